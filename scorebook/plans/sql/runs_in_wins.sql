SELECT named.player_name, avg(runs_scored) AS avg_runs_in_wins, count(*) AS innings_played
FROM (SELECT *, striker AS player_id FROM ({{legal_deliveries}}))
JOIN player_match USING (match_id, player_id)
JOIN (SELECT match_id, match_winner AS player_team FROM match_info) USING (match_id, player_team)
JOIN ({{cleaned_players}}) named USING (player_id)
GROUP BY ALL
