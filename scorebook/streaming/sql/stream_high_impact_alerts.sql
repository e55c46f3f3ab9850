SELECT event_id, match_id, innings_no, over_id, ball_id, if(bowler_wicket, 'wicket', 'runs') AS reason,
       bat.player_name AS striker_name, bowl.player_name AS bowler_name
FROM ({{distinct_messages}})
LEFT JOIN ({{latest_players}}) bat ON bat.player_id = striker
LEFT JOIN ({{latest_players}}) bowl ON bowl.player_id = bowler
WHERE NOT voided AND wides = 0 AND noballs = 0 AND (runs_scored::BIGINT + extra_runs > 6 OR bowler_wicket)
