WITH scores AS (
    SELECT match_id, lower(trim(venue_name, ' ')) AS venue, m.match_date, sum(team_runs)::BIGINT AS score
    FROM ({{deliveries_with_runs}}) JOIN ({{latest_matches}}) m USING (match_id)
    WHERE innings_no = 1 AND venue_name IS NOT NULL AND m.match_date IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, count(e.score) AS prior_matches, avg(e.score) AS par_score, s.score > avg(e.score) AS above_par
FROM scores s LEFT JOIN scores e ON e.venue = s.venue AND e.match_date < s.match_date
GROUP BY s.match_id, s.venue, s.match_date, s.score
