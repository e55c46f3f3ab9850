WITH scores AS (
    SELECT striker, match_id, m.match_date, sum(bat_runs)::BIGINT AS runs
    FROM ({{deliveries_with_runs}}) JOIN ({{latest_matches}}) m USING (match_id)
    WHERE legal AND striker IS NOT NULL AND m.match_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (count(*) OVER recent)::INTEGER AS prior_matches, avg(runs) OVER recent AS form_average,
       (match_date - max(match_date) OVER recent)::INTEGER AS days_since_last
FROM scores
WINDOW recent AS (
    PARTITION BY striker ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
