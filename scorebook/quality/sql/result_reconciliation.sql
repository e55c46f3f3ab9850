WITH b AS (SELECT * FROM ({{deliveries_with_runs}})),
totals AS (
    SELECT match_id, (sum(team_runs) FILTER (innings_no = 1))::BIGINT AS first_total,
           (sum(team_runs) FILTER (innings_no = 2))::BIGINT AS second_total,
           count(DISTINCT player_out) FILTER (innings_no = 2) AS fallen,
           CASE WHEN first_total > second_total THEN 1 WHEN first_total < second_total THEN 2 END AS innings_no
    FROM b GROUP BY match_id
),
batting_teams AS (
    SELECT match_id, innings_no, team_batting AS derived_winner FROM b
    WHERE team_batting IS NOT NULL
    GROUP BY match_id, innings_no, team_batting
    QUALIFY row_number() OVER (PARTITION BY match_id, innings_no ORDER BY count(*) DESC, team_batting) = 1
)
SELECT match_id, first_total, second_total, derived_winner,
       CASE innings_no WHEN 1 THEN first_total - second_total WHEN 2 THEN 10 - fallen END AS derived_margin,
       CASE WHEN first_total IS NULL OR second_total IS NULL THEN 'incomplete'
            WHEN (derived_winner = match_winner) IS NOT TRUE THEN 'winner_differs'
            WHEN (derived_margin = win_margin) IS NOT TRUE THEN 'margin_differs'
            ELSE 'ok' END AS status
FROM ({{latest_matches}})
LEFT JOIN totals USING (match_id)
LEFT JOIN batting_teams USING (match_id, innings_no)
WHERE win_type IN ('runs', 'wickets')
