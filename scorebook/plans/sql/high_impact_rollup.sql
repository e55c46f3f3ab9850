SELECT (3 - grouping(country_name) - grouping(city_name) - grouping(venue_name))::INTEGER AS level,
       country_name, city_name, venue_name, count(DISTINCT match_id) AS match_count, count(*) AS balls,
       sum(bat_runs)::BIGINT AS runs,
       count(*) FILTER (runs_scored::BIGINT + extra_runs > 6 OR bowler_wicket) AS high_impact_balls
FROM ({{deliveries_with_runs}}) JOIN ({{latest_matches}}) USING (match_id)
WHERE legal
GROUP BY ROLLUP (country_name, city_name, venue_name)
HAVING count(*) > 0
