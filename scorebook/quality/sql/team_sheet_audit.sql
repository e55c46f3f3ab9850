WITH lineups AS (
    SELECT match_id, count(*) AS players,
           count(*) FILTER (role_desc LIKE '%Captain%') AS captains,
           count(*) FILTER (role_desc LIKE '%Keeper%') AS keepers
    FROM ({{latest_appearances}})
    WHERE player_team IS NOT NULL
    GROUP BY match_id, lower(trim(player_team, ' '))
),
unlisted AS (
    SELECT match_id, unnest([striker, non_striker, bowler]) AS player_id FROM ball_by_ball
    EXCEPT
    SELECT match_id, player_id FROM player_match
)
SELECT match_id, count(players) AS sides,
       count(*) FILTER (players <> 11) AS wrong_size,
       count(*) FILTER (captains <> 1) AS wrong_captains,
       count(*) FILTER (keepers <> 1) AS wrong_keepers,
       count(player_id) AS unlisted_players
FROM (FROM lineups
      UNION ALL BY NAME
      FROM unlisted WHERE match_id IS NOT NULL AND player_id IS NOT NULL)
GROUP BY match_id
HAVING sides <> 2 OR wrong_size + wrong_captains + wrong_keepers + unlisted_players > 0
