WITH moves AS (
    SELECT *, team IS DISTINCT FROM lag(team) OVER (PARTITION BY player_id ORDER BY match_date, match_id) AS moved
    FROM ({{dated_appearances}})
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY player_id ORDER BY match_date, match_id) AS spell_no
    FROM moves
)
SELECT player_id, spell_no, team, min(match_date) AS valid_from,
       lead(min(match_date)) OVER (PARTITION BY player_id ORDER BY spell_no) AS valid_to,
       count(*) AS appearances
FROM numbered
GROUP BY player_id, spell_no, team
