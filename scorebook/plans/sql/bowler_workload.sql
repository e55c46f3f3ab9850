WITH days AS (
    SELECT bowler, match_date, count(*) AS balls FROM ball_by_ball
    WHERE bowler IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.bowler, d.match_date, d.balls,
       (sum(e.balls) FILTER (d.match_date - e.match_date < 7))::BIGINT AS balls_7d,
       sum(e.balls)::BIGINT AS balls_28d,
       4 * balls_7d / balls_28d AS load_ratio
FROM days d JOIN days e ON e.bowler = d.bowler AND d.match_date - e.match_date BETWEEN 0 AND 27
GROUP BY d.bowler, d.match_date, d.balls
