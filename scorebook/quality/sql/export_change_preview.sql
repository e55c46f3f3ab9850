WITH incoming AS (
    SELECT {{typed_ball_by_ball_cells}} FROM ({{tolerant_lines}})
    WHERE feed = 'ball_by_ball' AND cell['match_id'] IS NOT NULL
),
sides AS (
    SELECT *, {{dismissal_kinds}}
    FROM (SELECT *, 1 AS side, incoming::VARCHAR AS written FROM incoming
          UNION ALL
          SELECT *, -1, b::VARCHAR FROM ball_by_ball b SEMI JOIN incoming USING (match_id))
),
plain AS (
    SELECT * EXCLUDE (kind, settled) REPLACE (
        lower(trim(team_batting, ' ')) AS team_batting, lower(trim(team_bowling, ' ')) AS team_bowling,
        lower(trim(extra_type, ' ')) AS extra_type, {{implied_flags}})
    FROM sides
),
meanings AS (
    SELECT * EXCLUDE (side, written, match_date, matchdatesk),
           min(side) = -1 AS was_there, max(side) = 1 AS stays,
           list_sort(list(DISTINCT written) FILTER (side = -1))
               IS NOT DISTINCT FROM list_sort(list(DISTINCT written) FILTER (side = 1)) AS is_same,
           [min(match_date) FILTER (side = -1), max(match_date) FILTER (side = -1),
            min(matchdatesk) FILTER (side = -1), max(matchdatesk) FILTER (side = -1)] AS old_dates,
           [min(match_date) FILTER (side = 1), max(match_date) FILTER (side = 1),
            min(matchdatesk) FILTER (side = 1), max(matchdatesk) FILTER (side = 1)] AS new_dates,
           sum(side * (coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0))) AS run_change
    FROM plain
    GROUP BY ALL
),
deliveries AS (
    SELECT match_id, bool_or(was_there) AS stored, bool_or(stays) AS issued,
           bool_and(is_same) AS identical, sum(run_change) AS run_change,
           bool_and(was_there AND stays AND list_bool_and([
               old_dates[i] IS NULL OR old_dates[i] IS NOT DISTINCT FROM new_dates[i]
               FOR i IN range(1, 5)])) AS means_same
    FROM meanings
    GROUP BY match_id, innings_no, over_id, ball_id
)
SELECT match_id, bool_or(stored) AS reissued,
       count(*) FILTER (NOT stored) AS added,
       count(*) FILTER (NOT issued) AS removed,
       count(*) FILTER (stored AND issued AND NOT means_same) AS changed,
       count(*) FILTER (means_same AND NOT identical) AS reformatted,
       count(*) FILTER (identical) AS unchanged,
       sum(run_change)::BIGINT AS run_change
FROM deliveries
GROUP BY match_id
