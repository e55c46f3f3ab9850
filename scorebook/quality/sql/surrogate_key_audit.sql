WITH mentions(role, id, player_sk) AS (
    SELECT 'striker', striker, strikersk FROM ball_by_ball
    UNION ALL SELECT 'non_striker', non_striker, nonstriker_sk FROM ball_by_ball
    UNION ALL SELECT 'bowler', bowler, bowler_sk FROM ball_by_ball
    UNION ALL SELECT 'fielders', fielders, fielder_sk FROM ball_by_ball
    UNION ALL SELECT 'player_out', player_out, player_out_sk FROM ball_by_ball
)
SELECT role,
       CASE WHEN id = player_id THEN 'agrees'
            WHEN id <> player_id THEN 'conflicts'
            WHEN player_id IS NOT NULL THEN 'recoverable'
            WHEN player_sk IS NULL THEN 'no_key'
            ELSE 'unknown_key' END AS status,
       count(*) AS row_count
FROM mentions LEFT JOIN player USING (player_sk)
WHERE id IS NOT NULL OR player_sk IS NOT NULL
GROUP BY ALL
