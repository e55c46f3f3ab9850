SELECT year(match_date)::INTEGER AS year, month(match_date)::INTEGER AS month, count(*) AS match_count,
       count(*) FILTER (win_margin >= 100) AS high_margin,
       count(*) FILTER (win_margin BETWEEN 50 AND 99) AS medium_margin,
       count(*) FILTER (win_margin < 50 OR win_margin IS NULL) AS low_margin,
       count(*) FILTER (toss_winner = match_winner) / count(*) AS toss_win_share
FROM ({{latest_matches}})
GROUP BY ALL
