cell['match_id']::BIGINT AS match_id,
cell['over_id']::INTEGER AS over_id,
cell['ball_id']::INTEGER AS ball_id,
cell['innings_no']::INTEGER AS innings_no,
cell['team_batting'] AS team_batting,
cell['team_bowling'] AS team_bowling,
cell['striker_batting_position']::INTEGER AS striker_batting_position,
cell['extra_type'] AS extra_type,
cell['runs_scored']::INTEGER AS runs_scored,
cell['extra_runs']::INTEGER AS extra_runs,
cell['wides']::INTEGER AS wides,
cell['legbyes']::INTEGER AS legbyes,
cell['byes']::INTEGER AS byes,
cell['noballs']::INTEGER AS noballs,
cell['penalty']::INTEGER AS penalty,
cell['bowler_extras']::INTEGER AS bowler_extras,
cell['out_type'] AS out_type,
cell['caught']::BOOLEAN AS caught,
cell['bowled']::BOOLEAN AS bowled,
cell['run_out']::BOOLEAN AS run_out,
cell['lbw']::BOOLEAN AS lbw,
cell['retired_hurt']::BOOLEAN AS retired_hurt,
cell['stumped']::BOOLEAN AS stumped,
cell['caught_and_bowled']::BOOLEAN AS caught_and_bowled,
cell['hit_wicket']::BOOLEAN AS hit_wicket,
cell['obstructingfeild']::BOOLEAN AS obstructingfeild,
cell['bowler_wicket']::BOOLEAN AS bowler_wicket,
cell['match_date']::DATE AS match_date,
cell['season']::INTEGER AS season,
cell['striker']::BIGINT AS striker,
cell['non_striker']::BIGINT AS non_striker,
cell['bowler']::BIGINT AS bowler,
cell['player_out']::BIGINT AS player_out,
cell['fielders']::BIGINT AS fielders,
cell['striker_match_sk']::BIGINT AS striker_match_sk,
cell['strikersk']::BIGINT AS strikersk,
cell['nonstriker_match_sk']::BIGINT AS nonstriker_match_sk,
cell['nonstriker_sk']::BIGINT AS nonstriker_sk,
cell['fielder_match_sk']::BIGINT AS fielder_match_sk,
cell['fielder_sk']::BIGINT AS fielder_sk,
cell['bowler_match_sk']::BIGINT AS bowler_match_sk,
cell['bowler_sk']::BIGINT AS bowler_sk,
cell['playerout_match_sk']::BIGINT AS playerout_match_sk,
cell['battingteam_sk']::BIGINT AS battingteam_sk,
cell['bowlingteam_sk']::BIGINT AS bowlingteam_sk,
cell['keeper_catch']::BOOLEAN AS keeper_catch,
cell['player_out_sk']::BIGINT AS player_out_sk,
cell['matchdatesk']::DATE AS matchdatesk
