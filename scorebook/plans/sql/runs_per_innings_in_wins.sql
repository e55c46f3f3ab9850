SELECT player_id,
       count(DISTINCT (match_id, innings_no)) AS innings_played,
       sum(bat_runs)::BIGINT AS total_runs,
       total_runs / innings_played AS avg_runs_per_innings
FROM (SELECT *, striker AS player_id FROM ({{deliveries_with_runs}}))
JOIN ({{latest_appearances}}) USING (match_id, player_id)
JOIN ({{latest_matches}}) USING (match_id)
WHERE legal AND innings_no IS NOT NULL AND player_team = match_winner
GROUP BY player_id
