SELECT * FROM ({{cleaned_players}}) WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY player_sk DESC) = 1
