SELECT * EXCLUDE (season), season = (SELECT max(season) FROM ball_by_ball) AS latest
FROM (
    SELECT match_id, max(season) AS season,
           (sum(team_runs) FILTER (over_id BETWEEN 1 AND 10))::BIGINT AS runs_at_10,
           count(player_out) FILTER (over_id BETWEEN 1 AND 10) AS wickets_at_10,
           sum(team_runs)::BIGINT AS final_score
    FROM ({{deliveries_with_runs}})
    WHERE innings_no = 1 AND match_id IS NOT NULL
    GROUP BY match_id
    HAVING max(over_id) > 10 AND runs_at_10 IS NOT NULL
)
WHERE season IS NOT NULL
