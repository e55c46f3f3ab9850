SELECT striker, count(*) AS balls, sum(bat_runs)::BIGINT AS runs, count(DISTINCT season) AS seasons,
       max(season) AS last_season
FROM ({{deliveries_with_runs}})
WHERE legal AND striker IS NOT NULL
GROUP BY striker
