WITH aliases AS (
    SELECT *
    FROM (SELECT *, unnest([team_id::VARCHAR, lower(trim(team_name, ' '))]) AS alias FROM team)
    WHERE team_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alias ORDER BY team_sk DESC) = 1
),
sides AS (
    SELECT match_id, team_id, min(team_name) AS team_name
    FROM ({{latest_matches}}) JOIN aliases ON alias IN (lower(trim(team1, ' ')), lower(trim(team2, ' ')))
    GROUP BY ALL
),
spellings AS (
    SELECT DISTINCT match_id, unnest([team_batting, team_bowling]) AS spelling FROM ball_by_ball
)
SELECT s.match_id, spelling, coalesce(sides.team_name, aliases.team_name, spelling) AS team_name
FROM spellings s
LEFT JOIN aliases ON alias = lower(trim(spelling, ' '))
LEFT JOIN sides ON sides.match_id = s.match_id AND sides.team_id = aliases.team_id
