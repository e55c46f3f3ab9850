SELECT match_id, m.match_date, team_batting, player_name, sum(runs_scored)::BIGINT AS total_runs
FROM ({{legal_deliveries}})
JOIN match_info m USING (match_id)
JOIN team ON team_name = team_batting
JOIN ({{cleaned_players}}) ON player_id = striker_batting_position
GROUP BY ALL
