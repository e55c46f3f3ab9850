SELECT row_number() OVER (
           ORDER BY avg_runs_per_ball NULLS LAST, total_wickets DESC, player_name NULLS LAST
       )::INTEGER AS position, *
FROM ({{powerplay_economy}})
QUALIFY position <= 20
