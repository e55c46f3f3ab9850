SELECT table_name AS feed, column_name, ordinal_position::INTEGER AS position, data_type
FROM information_schema.columns
WHERE table_name IN ('ball_by_ball', 'match_info', 'player', 'player_match', 'team')
