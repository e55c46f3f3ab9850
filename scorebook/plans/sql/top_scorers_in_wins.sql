SELECT row_number() OVER (ORDER BY avg_runs_in_wins DESC NULLS LAST, player_name NULLS LAST)::INTEGER
           AS position,
       player_name, avg_runs_in_wins
FROM ({{runs_in_wins}})
QUALIFY position <= 20
