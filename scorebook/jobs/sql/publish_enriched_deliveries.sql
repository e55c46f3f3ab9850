SELECT season, match_id, innings_no, over_id, ball_id, striker, runs_scored, running_total_runs, high_impact
FROM ({{enriched_deliveries}})
