WITH versions AS (SELECT *, count(*) AS times FROM ball_by_ball GROUP BY ALL)
SELECT match_id, innings_no, over_id, ball_id, runs_scored, extra_runs,
       (sum(times) OVER delivery)::BIGINT AS copies, count(*) OVER delivery AS versions
FROM (SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) AS filled FROM versions)
WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL AND ball_id IS NOT NULL
WINDOW delivery AS (PARTITION BY match_id, innings_no, over_id, ball_id)
QUALIFY row_number() OVER (
    delivery ORDER BY filled DESC, runs_scored DESC NULLS LAST, extra_runs DESC NULLS LAST
) = 1
