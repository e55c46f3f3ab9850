WITH children AS (
    SELECT 'ball_match' AS link, match_id IS NULL AS no_key,
           (SELECT count(*) FROM match_info p WHERE p.match_id = c.match_id) AS parents
    FROM ball_by_ball c
    UNION ALL
    SELECT 'ball_team', team_batting IS NULL, (SELECT count(*) FROM team WHERE team_name = team_batting)
    FROM ball_by_ball
    UNION ALL
    SELECT 'ball_striker', match_id IS NULL OR striker IS NULL,
           (SELECT count(*) FROM player_match p WHERE p.match_id = c.match_id AND player_id = striker)
    FROM ball_by_ball c
    UNION ALL
    SELECT 'ball_bowler', match_id IS NULL OR bowler IS NULL,
           (SELECT count(*) FROM player_match p WHERE p.match_id = c.match_id AND player_id = bowler)
    FROM ball_by_ball c
    UNION ALL
    SELECT 'sheet_player', player_id IS NULL, (SELECT count(*) FROM player p WHERE p.player_id = c.player_id)
    FROM player_match c
    UNION ALL
    SELECT 'sheet_match', match_id IS NULL, (SELECT count(*) FROM match_info p WHERE p.match_id = c.match_id)
    FROM player_match c
)
SELECT link, count(parents) AS child_rows, count(*) FILTER (no_key) AS null_key_rows,
       count(*) FILTER (NOT no_key AND parents = 0) AS orphan_rows,
       count(*) FILTER (parents > 1) AS ambiguous_rows, coalesce(sum(parents), 0)::BIGINT AS joined_rows
FROM (VALUES ('ball_match'), ('ball_team'), ('ball_striker'), ('ball_bowler'), ('sheet_player'), ('sheet_match'))
    links(link)
LEFT JOIN children USING (link)
GROUP BY link
