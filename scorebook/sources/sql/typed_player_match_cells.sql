cell['player_match_sk']::BIGINT AS player_match_sk,
cell['playermatch_key']::DECIMAL(10, 2) AS playermatch_key,
cell['match_id']::BIGINT AS match_id,
cell['player_id']::BIGINT AS player_id,
cell['player_name'] AS player_name,
cell['dob']::DATE AS dob,
cell['batting_hand'] AS batting_hand,
cell['bowling_skill'] AS bowling_skill,
cell['country_name'] AS country_name,
cell['role_desc'] AS role_desc,
cell['player_team'] AS player_team,
cell['opposit_team'] AS opposit_team,
cell['season_year']::INTEGER AS season_year,
cell['is_manofthematch']::BOOLEAN AS is_manofthematch,
cell['age_as_on_match']::INTEGER AS age_as_on_match,
cell['isplayers_team_won']::BOOLEAN AS isplayers_team_won,
cell['batting_status'] AS batting_status,
cell['bowling_status'] AS bowling_status,
cell['player_captain'] AS player_captain,
cell['opposit_captain'] AS opposit_captain,
cell['player_keeper'] AS player_keeper,
cell['opposit_keeper'] AS opposit_keeper
