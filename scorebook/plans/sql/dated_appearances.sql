SELECT player_id, match_id, match_date, lower(trim(player_team, ' ')) AS team
FROM ({{latest_appearances}}) JOIN ({{latest_matches}}) USING (match_id)
WHERE match_date IS NOT NULL AND player_team IS NOT NULL
