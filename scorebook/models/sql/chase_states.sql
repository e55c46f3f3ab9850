WITH b AS (SELECT * FROM ({{deliveries_with_runs}}) WHERE match_id IS NOT NULL),
games AS (
    SELECT match_id, max(season) AS season, sum(team_runs) FILTER (innings_no = 1) AS first_total,
           sum(team_runs) FILTER (innings_no = 2) > first_total AS chase_won
    FROM b
    GROUP BY match_id
),
states AS (
    SELECT DISTINCT match_id, over_id, sum(team_runs) OVER w AS score,
           count(player_out) OVER w AS wickets_down
    FROM b
    WHERE innings_no = 2 AND over_id BETWEEN 1 AND 19
    WINDOW w AS (PARTITION BY match_id ORDER BY over_id)
)
SELECT match_id, over_id, (first_total + 1 - score)::BIGINT AS runs_needed, wickets_down, chase_won,
       season = (SELECT max(season) FROM ball_by_ball) AS latest
FROM states JOIN games USING (match_id)
WHERE runs_needed > 0 AND wickets_down < 10 AND season IS NOT NULL
