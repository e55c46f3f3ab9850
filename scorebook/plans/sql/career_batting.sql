SELECT player_id, count(*) AS innings, sum(card.runs)::BIGINT AS runs, max(card.runs) AS high_score,
       count(*) FILTER (card.runs BETWEEN 50 AND 99) AS fifties,
       count(*) FILTER (card.runs >= 100) AS hundreds,
       count(*) FILTER (dismissed) AS dismissals,
       sum(card.balls)::BIGINT AS balls,
       sum(card.runs) / nullif(dismissals, 0) AS batting_average,
       100 * sum(card.runs) / nullif(sum(card.balls), 0) AS strike_rate
FROM ({{batting_scorecard}}) card
WHERE innings_no IN (1, 2)
GROUP BY player_id
