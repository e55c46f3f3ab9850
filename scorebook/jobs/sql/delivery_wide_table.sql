SELECT b.match_id, innings_no, over_id, ball_id, striker, bowler, runs_scored, venue_name, match_winner,
       bat.player_name AS striker_name, bowl.player_name AS bowler_name,
       sheet.player_team AS striker_team, sheet.age_as_on_match AS striker_age
FROM ball_by_ball b
LEFT JOIN ({{latest_matches}}) m ON m.match_id = b.match_id
LEFT JOIN ({{latest_players}}) bat ON bat.player_id = striker
LEFT JOIN ({{latest_players}}) bowl ON bowl.player_id = bowler
LEFT JOIN ({{latest_appearances}}) sheet ON sheet.match_id = b.match_id AND sheet.player_id = striker
