WITH ball_by_ball AS ({{strict_ball_by_ball}}),
match_info AS ({{strict_match_info}}),
player AS ({{strict_player}}),
player_match AS ({{strict_player_match}}),
candidates(report, label, measure, ascending, descending) AS (
    SELECT 'season_runs_by_batter', player_name, total_runs::DOUBLE, season_year::DOUBLE, total_runs::DOUBLE
    FROM ({{season_runs_by_batter}})
    UNION ALL
    SELECT 'powerplay_economy', player_name, avg_runs_per_ball, avg_runs_per_ball, total_wickets
    FROM ({{powerplay_economy}})
    UNION ALL
    SELECT 'toss_outcomes', match_id::VARCHAR, NULL, rank() OVER (ORDER BY match_id NULLS FIRST), NULL
    FROM ({{toss_outcomes}})
    UNION ALL
    SELECT 'runs_in_wins', player_name, avg_runs_in_wins, NULL, avg_runs_in_wins FROM ({{runs_in_wins}})
    UNION ALL
    SELECT 'scores_by_venue', venue_name, avg_score, NULL, avg_score FROM ({{scores_by_venue}})
    UNION ALL
    SELECT 'dismissal_frequency', out_type, frequency, NULL, frequency FROM ({{dismissal_frequency}})
    UNION ALL
    SELECT 'toss_win_record', team1, wins_after_toss, NULL, wins_after_toss FROM ({{toss_win_record}})
)
SELECT report,
       row_number() OVER (
           PARTITION BY report ORDER BY ascending NULLS FIRST, descending DESC NULLS LAST, label NULLS FIRST
       )::INTEGER AS position,
       label, measure
FROM candidates
QUALIFY position <= 10
