SELECT player_name, avg(runs_scored) AS avg_runs_per_ball, count(bowler_wicket) AS total_wickets
FROM ({{powerplay_balls}})
GROUP BY ALL
