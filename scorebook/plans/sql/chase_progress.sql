WITH b AS (SELECT * FROM ({{deliveries_with_runs}}) WHERE keyed),
targets AS (SELECT match_id, sum(team_runs)::BIGINT + 1 AS target FROM b WHERE innings_no = 1 GROUP BY ALL)
SELECT DISTINCT match_id, over_id, ball_id, target,
       greatest(0, target - sum(team_runs) OVER so_far)::BIGINT AS runs_needed,
       greatest(0, 120 - count(*) FILTER (legal) OVER so_far) AS balls_left,
       greatest(0, 10 - count(player_out) OVER so_far) AS wickets_left,
       6 * runs_needed / nullif(balls_left, 0) AS required_rate
FROM b JOIN targets USING (match_id)
WHERE innings_no = 2
WINDOW so_far AS (PARTITION BY match_id ORDER BY over_id, ball_id)
