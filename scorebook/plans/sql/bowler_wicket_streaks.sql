WITH balls AS (
    SELECT match_id, bowler, innings_no, over_id, ball_id, count(*) FILTER (bowler_wicket) > 0 AS wicket
    FROM ({{deliveries_with_runs}})
    WHERE keyed AND legal AND bowler IS NOT NULL
    GROUP BY ALL
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY match_id, bowler ORDER BY innings_no, over_id, ball_id) AS n,
           n - row_number() OVER (PARTITION BY match_id, bowler, wicket ORDER BY innings_no, over_id, ball_id)
               AS island
    FROM balls
)
SELECT match_id, bowler, arg_min(innings_no, n) AS innings_no, arg_min(over_id, n) AS over_id,
       arg_min(ball_id, n) AS ball_id, count(*) AS wickets, count(*) >= 3 AS hat_trick
FROM islands
WHERE wicket
GROUP BY match_id, bowler, island
HAVING count(*) >= 2
