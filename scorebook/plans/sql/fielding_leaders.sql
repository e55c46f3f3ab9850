WITH credits AS (
    SELECT season, if(caught_and_bowled, bowler, fielders) AS player_id,
           CASE WHEN caught_and_bowled THEN 'c' WHEN caught THEN 'c' WHEN stumped THEN 's'
                WHEN run_out THEN 'r' END AS kind
    FROM ball_by_ball
)
SELECT season, player_id, count(*) FILTER (kind = 'c') AS catches,
       count(*) FILTER (kind = 's') AS stumpings, count(*) FILTER (kind = 'r') AS run_outs,
       count(*) AS dismissals, rank() OVER (PARTITION BY season ORDER BY count(*) DESC) AS season_rank
FROM credits
WHERE season IS NOT NULL AND player_id IS NOT NULL AND kind IS NOT NULL
GROUP BY season, player_id
QUALIFY season_rank <= 10
