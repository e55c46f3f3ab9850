SELECT toss_winner, match_outcome, count(*) AS match_count
FROM ({{toss_outcomes}})
WHERE toss_winner IS NOT NULL
GROUP BY ALL
