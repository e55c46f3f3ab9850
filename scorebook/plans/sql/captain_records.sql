SELECT player_id, count(*) AS matches, count(DISTINCT lower(trim(team, ' '))) AS teams,
       count(*) FILTER (match_winner = team) AS won,
       count(*) FILTER (match_winner = opponent) AS lost,
       count(*) FILTER (toss_winner = team) AS tosses_won,
       count(*) FILTER (toss_winner = team AND lower(trim(toss_name, ' ')) = 'bat') AS chose_to_bat,
       count(*) FILTER (toss_winner = team AND match_winner = team) AS won_after_toss,
       won / nullif(won + lost, 0) AS win_share
FROM ({{latest_appearances}}) sheet
JOIN ({{match_sides}}) sides USING (match_id)
WHERE role_desc LIKE '%Captain%' AND lower(trim(player_team, ' ')) = lower(trim(team, ' '))
GROUP BY player_id
