SELECT team AS team_a, opponent AS team_b, count(*) AS played,
       count(*) FILTER (match_winner = team) AS wins_a,
       count(*) FILTER (match_winner = opponent) AS wins_b,
       played - wins_a - wins_b AS undecided,
       max(match_date) AS last_date,
       first(match_winner ORDER BY match_date DESC NULLS LAST, match_id DESC)
           FILTER (match_winner IN (team, opponent)) AS last_winner
FROM ({{match_sides}})
WHERE team < opponent
GROUP BY team, opponent
