SELECT match_id, innings_no, sum(team_runs)::BIGINT AS score, count(player_out) AS wickets,
       count(*) FILTER (wides = 0 AND noballs = 0) AS legal_balls, max(over_id) AS last_over
FROM ({{deciding_messages}})
WHERE NOT voided
GROUP BY ALL
