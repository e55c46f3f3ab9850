WITH match_scores AS (
    SELECT match_id, venue_name, sum(runs_scored)::BIGINT AS score
    FROM ({{legal_deliveries}}) JOIN match_info USING (match_id)
    GROUP BY ALL
)
SELECT venue_name, avg(score) AS avg_score, max(score) AS highest_score
FROM match_scores
GROUP BY ALL
