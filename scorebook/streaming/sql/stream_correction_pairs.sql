WITH messages AS (
    SELECT *, if(voided, 0, team_runs) AS runs, epoch_us(event_time) AS micros FROM ({{distinct_messages}})
)
SELECT o.event_id AS original_id, c.event_id AS correction_id, match_id,
       (c.micros - o.micros) // 1000000 AS delay_seconds, c.voided, c.runs - o.runs AS run_change
FROM messages o JOIN messages c USING (match_id, innings_no, over_id, ball_id)
WHERE o.revision = 0 AND c.revision > 0 AND c.micros - o.micros BETWEEN 0 AND 1800000000
