SELECT match_id, team_batting, player_id, m.match_date, player_name,
       sum(bat_runs)::BIGINT AS total_runs
FROM ({{deliveries_with_runs}})
JOIN ({{latest_matches}}) m USING (match_id)
JOIN ({{latest_players}}) ON player_id = striker
WHERE legal AND team_batting IN (SELECT team_name FROM team)
GROUP BY ALL
