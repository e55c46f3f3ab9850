SELECT bowler,
       CASE WHEN over_id <= 6 THEN 'powerplay' WHEN over_id <= 15 THEN 'middle' ELSE 'death' END
           AS phase,
       count(*) FILTER (legal) AS legal_balls,
       sum(cost)::BIGINT AS runs_conceded,
       count(*) FILTER (bowler_wicket) AS wickets,
       6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM ({{deliveries_with_runs}})
WHERE bowler IS NOT NULL AND innings_no IN (1, 2) AND over_id BETWEEN 1 AND 20
GROUP BY bowler, phase
