SELECT named.player_name, games.season_year, sum(runs_scored)::BIGINT AS total_runs
FROM (SELECT *, striker AS player_id FROM ({{legal_deliveries}}))
JOIN player_match USING (match_id, player_id)
JOIN match_info games USING (match_id)
JOIN ({{cleaned_players}}) named USING (player_id)
GROUP BY ALL
