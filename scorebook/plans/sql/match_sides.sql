SELECT *, team1 AS team, team2 AS opponent FROM ({{latest_matches}}) WHERE team1 <> team2
UNION ALL
SELECT *, team2, team1 FROM ({{latest_matches}}) WHERE team1 <> team2
