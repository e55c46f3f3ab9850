SELECT team_name,
       CASE WHEN win_margin >= 100 THEN 'high' WHEN win_margin >= 50 THEN 'medium' ELSE 'low' END
           AS win_margin_category,
       if(age_as_on_match >= 35, 'Veteran', 'Non-Veteran') AS veteran_status,
       if(contains(player.batting_hand, 'Left'), 'Left-Handed', 'Right-Handed') AS batting_style,
       count(*) AS balls, coalesce(sum(runs_scored), 0)::BIGINT AS runs,
       count(*) FILTER (high_impact) AS high_impact_balls, max(running_total_runs) AS highest_total
FROM ({{enriched_deliveries}}) b
JOIN match_info ON match_info.match_id = b.match_id
JOIN player_match ON player_match.match_id = b.match_id AND player_match.player_id = striker
JOIN player ON player.player_id = striker
JOIN team ON team_name = team_batting
GROUP BY ALL
