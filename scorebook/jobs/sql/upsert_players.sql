WITH stored AS (
    SELECT * FROM player WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY player_sk DESC) = 1
),
incoming AS (
    SELECT cell['player_id']::BIGINT AS player_id, arg_max(cell, line_id) AS cell
    FROM ({{tolerant_lines}})
    WHERE feed = 'player' AND cell['player_id'] IS NOT NULL
    GROUP BY 1
),
merged AS (
    SELECT player_id,
           coalesce(cell['player_name'], player_name) AS player_name,
           coalesce(cell['dob']::DATE, dob) AS dob,
           coalesce(cell['batting_hand'], batting_hand) AS batting_hand,
           coalesce(cell['bowling_skill'], bowling_skill) AS bowling_skill,
           coalesce(cell['country_name'], country_name) AS country_name
    FROM stored FULL JOIN incoming USING (player_id)
),
changed AS (SELECT * FROM merged EXCEPT SELECT * EXCLUDE (player_sk) FROM stored)
SELECT *, CASE WHEN player_id NOT IN (SELECT player_id FROM stored) THEN 'inserted'
               WHEN player_id IN (SELECT player_id FROM changed) THEN 'updated'
               ELSE 'unchanged' END AS action
FROM merged
