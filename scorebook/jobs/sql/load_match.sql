SELECT *, year(match_date)::INTEGER AS year, month(match_date)::INTEGER AS month,
       day(match_date)::INTEGER AS dayofmonth,
       CASE WHEN win_margin >= 100 THEN 'high' WHEN win_margin >= 50 THEN 'medium' ELSE 'low' END
           AS win_margin_category,
       if(toss_winner = match_winner, 'Yes', 'No') AS toss_match_winner
FROM ({{strict_match_info}})
