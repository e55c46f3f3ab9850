WITH gaps AS (
    SELECT match_id, team_runs, epoch_us(event_time) AS micros,
           micros - lag(micros) OVER (PARTITION BY match_id ORDER BY micros) AS gap
    FROM ({{distinct_messages}})
    WHERE revision = 0 AND NOT voided AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300e6) OVER (PARTITION BY match_id ORDER BY micros) AS session FROM gaps
)
SELECT match_id, make_timestamp(min(micros)) AS session_start, make_timestamp(max(micros)) AS session_end,
       count(*) AS messages, sum(team_runs)::BIGINT AS runs
FROM numbered
GROUP BY match_id, session
