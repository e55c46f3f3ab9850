WITH progress AS (
    SELECT match_id, innings_no, striker, over_id, ball_id,
           sum(bat_runs) OVER so_far AS score, count(*) FILTER (wides = 0) OVER so_far AS balls_faced
    FROM ({{deliveries_with_runs}})
    WHERE keyed AND striker IS NOT NULL
    WINDOW so_far AS (PARTITION BY match_id, innings_no, striker ORDER BY over_id, ball_id)
),
reached AS (
    SELECT match_id, innings_no, striker, milestone, over_id, ball_id, balls_faced
    FROM progress JOIN (VALUES (50), (100)) marks(milestone) ON score >= milestone
    QUALIFY row_number() OVER (
        PARTITION BY match_id, innings_no, striker, milestone ORDER BY over_id, ball_id
    ) = 1
)
SELECT *, rank() OVER (PARTITION BY milestone ORDER BY balls_faced) AS speed_rank FROM reached
