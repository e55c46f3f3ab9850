cell['team_sk']::BIGINT AS team_sk,
cell['team_id']::BIGINT AS team_id,
cell['team_name'] AS team_name
