SELECT line_id,
       cell['match_id']::BIGINT AS match_id,
       cell['innings_no']::INTEGER AS innings_no,
       cell['over_id']::INTEGER AS over_id,
       cell['ball_id']::INTEGER AS ball_id,
       cell['team_batting'] AS team_batting,
       cell['runs_scored']::INTEGER AS runs_scored,
       cell['legbyes']::INTEGER AS legbyes,
       cell['byes']::INTEGER AS byes,
       cell['out_type'] AS out_type,
       cell['bowler_wicket']::BOOLEAN AS bowler_wicket,
       cell['match_date']::DATE AS match_date,
       cell['player_out']::BIGINT AS player_out
FROM ({{tolerant_lines}})
WHERE feed = 'ball_by_ball'
