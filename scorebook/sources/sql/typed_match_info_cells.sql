cell['match_sk']::BIGINT AS match_sk,
cell['match_id']::BIGINT AS match_id,
cell['team1'] AS team1,
cell['team2'] AS team2,
cell['match_date']::DATE AS match_date,
cell['season_year']::INTEGER AS season_year,
cell['venue_name'] AS venue_name,
cell['city_name'] AS city_name,
cell['country_name'] AS country_name,
cell['toss_winner'] AS toss_winner,
cell['match_winner'] AS match_winner,
cell['toss_name'] AS toss_name,
cell['win_type'] AS win_type,
cell['outcome_type'] AS outcome_type,
cell['manofmatch'] AS manofmatch,
cell['win_margin']::INTEGER AS win_margin,
cell['country_id']::BIGINT AS country_id
