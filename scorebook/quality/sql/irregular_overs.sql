SELECT match_id, innings_no, over_id,
       count(DISTINCT ball_id) FILTER (legal) AS legal_balls,
       count(*) - count(DISTINCT ball_id) AS repeated_rows,
       greatest(max(ball_id), 0) - count(DISTINCT ball_id) FILTER (ball_id > 0) AS missing_balls
FROM ({{deliveries_with_runs}})
WHERE keyed
GROUP BY match_id, innings_no, over_id
QUALIFY repeated_rows > 0 OR missing_balls > 0 OR legal_balls > 6
    OR (legal_balls < 6 AND over_id < max(over_id) OVER (PARTITION BY match_id, innings_no))
