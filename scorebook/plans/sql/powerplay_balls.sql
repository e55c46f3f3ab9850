SELECT named.player_name, runs_scored, bowler_wicket
FROM (SELECT *, bowler AS player_id FROM ({{legal_deliveries}}) WHERE over_id <= 6)
JOIN player_match USING (match_id, player_id)
JOIN ({{cleaned_players}}) named USING (player_id)
