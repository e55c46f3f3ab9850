SELECT *, if(age_as_on_match >= 35, 'Veteran', 'Non-Veteran') AS veteran_status,
       2026 - season_year AS years_since_debut
FROM ({{strict_player_match}})
