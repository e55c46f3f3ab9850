WITH sides AS (SELECT * FROM ({{match_sides}}) WHERE season_year IS NOT NULL),
results AS (
    SELECT season_year, team, count(*) AS played, count(*) FILTER (match_winner = team) AS won,
           count(*) FILTER (match_winner = opponent) AS lost
    FROM sides GROUP BY ALL
),
rates AS (
    SELECT season_year, team,
           6 * sum(team_runs) FILTER (team_batting = team)
               / nullif(count(*) FILTER (team_batting = team AND legal), 0) AS rate_for,
           6 * sum(team_runs) FILTER (team_bowling = team)
               / nullif(count(*) FILTER (team_bowling = team AND legal), 0) AS rate_against
    FROM sides JOIN ({{deliveries_with_runs}}) USING (match_id)
    WHERE innings_no IN (1, 2)
    GROUP BY ALL
)
SELECT season_year, team, played, won, lost, played + won - lost AS points, rate_for, rate_against,
       rate_for - rate_against AS net_run_rate,
       rank() OVER (PARTITION BY season_year ORDER BY played + won - lost DESC) AS season_rank
FROM results LEFT JOIN rates USING (season_year, team)
