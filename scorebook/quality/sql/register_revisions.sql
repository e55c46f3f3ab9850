WITH cells AS (
    SELECT 'match_info' AS table_name, *
    FROM (SELECT match_sk AS sk, [match_id] AS entry_key,
                 COLUMNS(* EXCLUDE (match_sk))::VARCHAR FROM match_info)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sk, entry_key))))
    UNION ALL
    SELECT 'player', *
    FROM (SELECT player_sk AS sk, [player_id] AS entry_key,
                 COLUMNS(* EXCLUDE (player_sk))::VARCHAR FROM player)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sk, entry_key))))
    UNION ALL
    SELECT 'player_match', *
    FROM (SELECT player_match_sk AS sk, [match_id, player_id] AS entry_key,
                 COLUMNS(* EXCLUDE (player_match_sk))::VARCHAR FROM player_match)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sk, entry_key))))
    UNION ALL
    SELECT 'team', *
    FROM (SELECT team_sk AS sk, [team_id] AS entry_key,
                 COLUMNS(* EXCLUDE (team_sk))::VARCHAR FROM team)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (sk, entry_key))))
)
SELECT table_name, array_to_string(cells.entry_key, '/') AS entry_key, sk AS entry_sk,
       lead(sk) OVER onward AS next_sk, column_name, cell AS old_value,
       lead(cell) OVER onward AS new_value
FROM cells
WHERE list_count(cells.entry_key) = len(cells.entry_key)
WINDOW onward AS (PARTITION BY table_name, cells.entry_key, column_name ORDER BY sk)
QUALIFY next_sk IS NOT NULL AND old_value IS DISTINCT FROM new_value
