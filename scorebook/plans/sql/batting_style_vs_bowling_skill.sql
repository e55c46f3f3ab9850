SELECT if(contains(bat.batting_hand, 'Left'), 'Left-Handed', 'Right-Handed') AS batting_style,
       coalesce(bowl.bowling_skill, 'unknown') AS bowling_skill,
       count(*) AS balls, sum(bat_runs)::BIGINT AS runs, count(*) FILTER (bowler_wicket) AS wickets,
       runs / balls AS runs_per_ball, balls / nullif(wickets, 0) AS balls_per_wicket
FROM ({{deliveries_with_runs}})
JOIN ({{latest_players}}) bat ON bat.player_id = striker
JOIN ({{latest_players}}) bowl ON bowl.player_id = bowler
WHERE legal
GROUP BY 1, 2
