SELECT 'most_economical_bowlers' AS chart, player_name AS label, 'avg_runs_per_ball' AS series,
       avg_runs_per_ball AS value
FROM ({{most_economical_bowlers}})
UNION ALL
SELECT 'toss_outcome_counts', toss_winner, match_outcome, match_count FROM ({{toss_outcome_counts}})
UNION ALL
SELECT 'top_scorers_in_wins', player_name, 'avg_runs_in_wins', avg_runs_in_wins
FROM ({{top_scorers_in_wins}})
UNION ALL
SELECT 'scores_by_venue', venue_name, 'avg_score', avg_score FROM ({{scores_by_venue}})
UNION ALL
SELECT 'dismissal_frequency', out_type, 'frequency', frequency FROM ({{dismissal_frequency}})
UNION ALL
SELECT 'toss_win_record', team1, 'wins_after_toss', wins_after_toss FROM ({{toss_win_record}})
