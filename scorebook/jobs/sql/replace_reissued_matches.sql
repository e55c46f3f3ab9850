WITH incoming AS (
    SELECT cell['match_id']::BIGINT AS match_id, count(*) AS n,
           sum(coalesce(cell['runs_scored']::BIGINT, 0) + coalesce(cell['extra_runs']::BIGINT, 0)) AS runs
    FROM ({{tolerant_lines}})
    WHERE feed = 'ball_by_ball' AND cell['match_id'] IS NOT NULL
    GROUP BY 1
),
stored AS (SELECT match_id, count(*) AS n, sum(team_runs) AS runs FROM ({{deliveries_with_runs}}) GROUP BY 1)
SELECT match_id,
       CASE WHEN incoming.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'added' ELSE 'replaced' END AS origin,
       coalesce(incoming.n, stored.n) AS row_count,
       coalesce(incoming.runs, stored.runs)::BIGINT AS total_runs
FROM stored FULL JOIN incoming USING (match_id)
