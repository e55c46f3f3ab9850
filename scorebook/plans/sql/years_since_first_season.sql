SELECT player_match_sk, player_id, season_year,
       if(player_id IS NULL, NULL, min(season_year) OVER (PARTITION BY player_id)) AS first_season,
       2026 - first_season AS years_since_first_season,
       season_year - first_season AS years_at_match
FROM player_match
