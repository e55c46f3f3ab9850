WITH results AS (
    SELECT team, match_date, match_winner = team AS won,
           count(*) FILTER (match_winner <> team) OVER (PARTITION BY team ORDER BY match_date, match_id) AS losses
    FROM ({{match_sides}})
    WHERE match_date IS NOT NULL AND match_winner IN (team, opponent)
),
stretches AS (
    SELECT team, losses, count(*) AS games, count(*) FILTER (won) AS wins,
           min(match_date) FILTER (won) AS since, max(match_date) FILTER (won) AS till
    FROM results GROUP BY ALL
)
SELECT team, sum(games)::BIGINT AS decided, max(wins) AS longest_streak,
       first(since ORDER BY wins DESC, losses) AS streak_start,
       first(till ORDER BY wins DESC, losses) AS streak_end,
       arg_max(wins, losses) AS current_streak
FROM stretches
GROUP BY team
