WITH RECURSIVE pairs AS ({{duplicate_player_candidates}}),
links(one, other) AS (
    SELECT player_a, player_b FROM pairs UNION ALL SELECT player_b, player_a FROM pairs
),
reached(player_id, origin) AS (
    SELECT player_id, player_id FROM player WHERE player_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = player_id
),
labelled AS (SELECT player_id, min(origin) AS person_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY person_id) AS ids FROM labelled
