WITH totals AS (
    SELECT season_year, striker AS player_id, sum(bat_runs)::BIGINT AS total_runs
    FROM ({{deliveries_with_runs}}) JOIN ({{latest_matches}}) USING (match_id)
    WHERE legal AND season_year IS NOT NULL AND striker IS NOT NULL
    GROUP BY ALL
)
SELECT season_year, player_id, player_name, total_runs
FROM totals LEFT JOIN ({{latest_players}}) USING (player_id)
QUALIFY row_number() OVER (PARTITION BY season_year ORDER BY total_runs DESC, player_id) = 1
