WITH deciding AS ({{deciding_messages}})
SELECT match_id, innings_no, over_id, ball_id, striker, bowler, runs_scored, extra_runs, player_out,
       'kept' AS origin
FROM ball_by_ball ANTI JOIN deciding USING (match_id, innings_no, over_id, ball_id)
UNION ALL
SELECT match_id, innings_no, over_id, ball_id, striker, bowler, runs_scored, extra_runs, player_out,
       coalesce(origin, 'inserted')
FROM deciding
LEFT JOIN (SELECT DISTINCT match_id, innings_no, over_id, ball_id, 'updated' AS origin FROM ball_by_ball)
    USING (match_id, innings_no, over_id, ball_id)
WHERE NOT voided
