WITH sides AS (
    SELECT team, match_id, match_date, list(player_id) AS side FROM ({{dated_appearances}}) GROUP BY ALL
),
paired AS (
    SELECT *, lag(match_id) OVER fixtures AS previous_match_id, lag(side) OVER fixtures AS old_side
    FROM sides
    WINDOW fixtures AS (PARTITION BY team ORDER BY match_date, match_id)
)
SELECT team, match_id, previous_match_id, len(list_intersect(side, old_side)) AS retained,
       coalesce(array_to_string(list_sort([p FOR p IN side IF NOT list_contains(old_side, p)]), ','), '')
           AS players_in,
       coalesce(array_to_string(list_sort([p FOR p IN old_side IF NOT list_contains(side, p)]), ','), '')
           AS players_out
FROM paired
WHERE previous_match_id IS NOT NULL
