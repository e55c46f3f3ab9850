WITH RECURSIVE members AS (
    SELECT DISTINCT match_id, lower(trim(player_team, ' ')) AS team, player_id FROM player_match
    WHERE match_id IS NOT NULL AND player_id IS NOT NULL AND player_team IS NOT NULL
),
links AS (
    SELECT DISTINCT a.player_id AS one, b.player_id AS other FROM members a JOIN members b USING (match_id, team)
),
reached(player_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reached JOIN links ON one = player_id
),
labelled AS (SELECT player_id, min(origin) AS component_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
