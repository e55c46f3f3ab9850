SELECT team,
       count(*) FILTER (team = team1) AS home_played,
       count(*) FILTER (team = team1 AND match_winner = team) AS home_won,
       count(*) FILTER (team = team2) AS away_played,
       count(*) FILTER (team = team2 AND match_winner = team) AS away_won,
       home_won / nullif(home_played, 0) - away_won / nullif(away_played, 0) AS advantage
FROM ({{match_sides}})
WHERE match_winner IN (team1, team2)
GROUP BY team
