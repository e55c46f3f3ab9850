WITH controls(report, row_count, figure) AS (
    SELECT 'match_runs_by_batting_position', count(*), sum(total_runs) FROM ({{match_runs_by_batting_position}})
    UNION ALL
    SELECT 'season_runs_by_batting_position', count(*), sum(total_runs) FROM ({{season_runs_by_batting_position}})
    UNION ALL
    SELECT 'powerplay_economy', count(*), sum(total_wickets) FROM ({{powerplay_economy}})
    UNION ALL
    SELECT 'toss_outcomes', count(*), count(*) FILTER (match_outcome = 'Won') FROM ({{toss_outcomes}})
    UNION ALL
    SELECT 'runs_in_wins', count(*), sum(innings_played) FROM ({{runs_in_wins}})
    UNION ALL
    SELECT 'scores_by_venue', count(*), sum(highest_score) FROM ({{scores_by_venue}})
    UNION ALL
    SELECT 'dismissal_frequency', count(*), sum(frequency) FROM ({{dismissal_frequency}})
    UNION ALL
    SELECT 'toss_win_record', count(*), sum(wins_after_toss) FROM ({{toss_win_record}})
)
SELECT report, row_count, coalesce(figure, 0)::BIGINT AS control_total FROM controls
