WITH b AS (SELECT * FROM ({{deliveries_with_runs}}) WHERE legal),
batting AS (SELECT match_id, striker AS player_id, count(*) AS faced, sum(bat_runs) AS scored FROM b GROUP BY ALL),
bowling AS (
    SELECT match_id, bowler AS player_id, count(*) AS sent, count(*) FILTER (bowler_wicket) AS taken
    FROM b GROUP BY ALL
)
SELECT season_year, if(age_as_on_match >= 35, 'Veteran', 'Non-Veteran') AS veteran_status,
       count(*) AS appearances, count(DISTINCT player_id) AS players,
       coalesce(sum(faced), 0)::BIGINT AS balls_faced, coalesce(sum(scored), 0)::BIGINT AS runs,
       coalesce(sum(sent), 0)::BIGINT AS balls_bowled, coalesce(sum(taken), 0)::BIGINT AS wickets,
       count(*) FILTER (faced IS NULL AND sent IS NULL) AS idle_appearances
FROM ({{latest_appearances}})
LEFT JOIN batting USING (match_id, player_id)
LEFT JOIN bowling USING (match_id, player_id)
GROUP BY ALL
