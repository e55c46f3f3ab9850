WITH standing AS (
    SELECT * FROM ({{deciding_messages}}) ANTI JOIN ball_by_ball USING (match_id) WHERE NOT voided
),
targets AS (SELECT match_id, sum(team_runs) + 1 AS target FROM standing WHERE innings_no = 1 GROUP BY ALL),
states AS (
    SELECT DISTINCT match_id, over_id, sum(team_runs) OVER w AS score,
           count(player_out) OVER w AS wickets_down,
           count(*) FILTER (wides = 0 AND noballs = 0) OVER (PARTITION BY match_id, over_id) >= 6
               OR over_id < max(over_id) OVER (PARTITION BY match_id) AS finished
    FROM standing
    WHERE innings_no = 2 AND over_id >= 1
    WINDOW w AS (PARTITION BY match_id ORDER BY over_id)
)
SELECT match_id, over_id, (target - score)::BIGINT AS runs_needed, wickets_down
FROM states JOIN targets USING (match_id)
WHERE finished AND over_id <= 19 AND runs_needed > 0 AND wickets_down < 10
