WITH pairs AS (
    SELECT striker, bowler, count(DISTINCT match_id) AS meetings, count(*) AS balls,
           sum(bat_runs)::BIGINT AS runs,
           count(*) FILTER (bowler_wicket AND player_out = striker) AS dismissals
    FROM ({{deliveries_with_runs}})
    WHERE legal AND striker IS NOT NULL AND bowler IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * runs / balls AS strike_rate,
       100 * (sum(runs) OVER batter - runs) / nullif(sum(balls) OVER batter - balls, 0)
           AS strike_rate_vs_others
FROM pairs
WINDOW batter AS (PARTITION BY striker)
