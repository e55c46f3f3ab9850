WITH cells AS (
    SELECT 'ball_by_ball' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ball_by_ball)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'match_info', * FROM (SELECT COLUMNS(*)::VARCHAR FROM match_info)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'player', * FROM (SELECT COLUMNS(*)::VARCHAR FROM player)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'player_match', * FROM (SELECT COLUMNS(*)::VARCHAR FROM player_match)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'team', * FROM (SELECT COLUMNS(*)::VARCHAR FROM team)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT feed, column_name, count(*) AS n, count(cell) AS filled,
           count(*) FILTER (upper(trim(cell, ' ')) IN ('', 'NULL')) AS placeholders
    FROM cells GROUP BY ALL
)
SELECT feed AS table_name, column_name, position,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END
           AS data_type,
       coalesce(n, 0) AS row_count, coalesce(n - filled, 0) AS null_count,
       coalesce(placeholders, 0) AS placeholder_count
FROM ({{feed_columns}}) LEFT JOIN counts USING (feed, column_name)
