WITH placed AS (
    SELECT *, epoch_us(received_at) - epoch_us(event_time) > 600e6 AS late,
           make_timestamp((floor(epoch_us(event_time) / 300e6)::BIGINT - unnest([0, 1])) * 300000000)
               AS window_start
    FROM ({{distinct_messages}})
    WHERE revision = 0 AND NOT voided AND event_time IS NOT NULL
)
SELECT match_id, window_start, count(*) FILTER (NOT late) AS messages,
       coalesce(sum(team_runs) FILTER (NOT late), 0)::BIGINT AS runs,
       count(player_out) FILTER (NOT late) AS wickets, count(*) FILTER (late) AS late_messages
FROM placed
GROUP BY ALL
