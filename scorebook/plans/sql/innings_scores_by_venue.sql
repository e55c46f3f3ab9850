WITH scores AS (
    SELECT match_id, innings_no, lower(trim(venue_name, ' ')) AS venue, sum(team_runs)::BIGINT AS score
    FROM ({{deliveries_with_runs}}) JOIN ({{latest_matches}}) USING (match_id)
    WHERE innings_no IN (1, 2) AND venue_name IS NOT NULL
    GROUP BY ALL
)
SELECT venue, innings_no, count(*) AS innings_count, avg(score) AS avg_score,
       median(score)::DOUBLE AS median_score, max(score) AS highest_score
FROM scores
GROUP BY ALL
