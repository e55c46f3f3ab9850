WITH totals AS (
    SELECT season, striker AS player_id, sum(bat_runs)::BIGINT AS total_runs
    FROM ({{deliveries_with_runs}})
    WHERE legal AND season IS NOT NULL AND striker IS NOT NULL
    GROUP BY ALL
)
SELECT season,
       row_number() OVER (PARTITION BY season ORDER BY total_runs DESC, player_id)::INTEGER AS position,
       player_id, player_name, total_runs
FROM totals LEFT JOIN ({{latest_players}}) USING (player_id)
QUALIFY position <= 10
