SELECT file_name, count(*) AS row_count, count(DISTINCT cell['match_id']::BIGINT) AS match_count,
       coalesce(sum(cell['runs_scored']::BIGINT), 0)::BIGINT AS total_runs,
       count(*) FILTER (
           cell['runs_scored']::BIGINT + cell['extra_runs']::BIGINT > 6 OR cell['bowler_wicket']::BOOLEAN
       ) AS high_impact_balls
FROM ({{strict_lines}})
WHERE feed = 'ball_by_ball' AND cell['wides'] = '0' AND cell['noballs'] = '0'
GROUP BY file_name
