WITH named AS (
    SELECT match_id, innings_no, team_batting, count(*) AS n, sum(team_runs) AS runs
    FROM ({{deliveries_with_runs}})
    WHERE match_id IS NOT NULL AND innings_no IN (3, 4)
    GROUP BY ALL
),
innings AS (
    SELECT match_id, innings_no, sum(runs)::BIGINT AS runs,
           any_value(team_batting ORDER BY n DESC, team_batting) AS team
    FROM named
    GROUP BY ALL
)
SELECT match_id, a.runs AS first_total, b.runs AS second_total,
       CASE WHEN a.runs > b.runs THEN a.team WHEN a.runs < b.runs THEN b.team END AS derived_winner,
       match_winner,
       CASE WHEN lower(trim(win_type, ' ')) IS DISTINCT FROM 'tie' THEN 'not_a_tie'
            WHEN a.runs IS NULL OR b.runs IS NULL THEN 'incomplete'
            WHEN a.runs = b.runs THEN 'tied_again'
            WHEN derived_winner = match_winner THEN 'ok'
            ELSE 'winner_differs' END AS status
FROM (FROM innings WHERE innings_no = 3) a
FULL JOIN (FROM innings WHERE innings_no = 4) b USING (match_id)
LEFT JOIN ({{latest_matches}}) USING (match_id)
