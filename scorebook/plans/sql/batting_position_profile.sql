SELECT season, striker_batting_position AS batting_position,
       count(*) FILTER (wides = 0) AS balls,
       sum(bat_runs)::BIGINT AS runs,
       count(*) FILTER (runs_scored IN (4, 6)) AS boundaries,
       count(*) FILTER (player_out = striker) AS dismissals,
       100 * runs / nullif(balls, 0) AS strike_rate,
       runs / nullif(dismissals, 0) AS batting_average,
       runs / nullif(sum(runs) OVER (PARTITION BY season), 0) AS share_of_runs
FROM ({{deliveries_with_runs}})
WHERE season IS NOT NULL AND innings_no IN (1, 2) AND striker_batting_position BETWEEN 1 AND 11
GROUP BY 1, 2
