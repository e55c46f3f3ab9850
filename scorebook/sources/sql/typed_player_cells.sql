cell['player_sk']::BIGINT AS player_sk,
cell['player_id']::BIGINT AS player_id,
cell['player_name'] AS player_name,
cell['dob']::DATE AS dob,
cell['batting_hand'] AS batting_hand,
cell['bowling_skill'] AS bowling_skill,
cell['country_name'] AS country_name
