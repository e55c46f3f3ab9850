WITH sizes(feed, row_count, column_count) AS (
    SELECT 'ball_by_ball', count(*), 50 FROM ({{load_ball_by_ball}})
    UNION ALL SELECT 'match_info', count(*), 22 FROM ({{load_match}})
    UNION ALL SELECT 'player', count(*), 8 FROM ({{load_player}})
    UNION ALL SELECT 'player_match', count(*), 24 FROM ({{load_player_match}})
    UNION ALL SELECT 'team', count(*), 3 FROM ({{load_team}})
)
SELECT feed, unnest(['transformed', 'live', 'external']) AS layer, row_count, column_count FROM sizes
