WITH weighted AS (
    SELECT striker, bat_runs,
           (SELECT count(*) FROM match_info m WHERE m.match_id = b.match_id)
           * (SELECT count(*) FROM player_match s
              WHERE s.match_id = b.match_id AND s.player_id = b.striker)
           * (SELECT count(*) FROM player p WHERE p.player_id = b.striker) AS times
    FROM ({{deliveries_with_runs}}) b
    WHERE legal AND striker IS NOT NULL
)
SELECT striker AS player_id,
       sum(bat_runs)::BIGINT AS scored_runs,
       sum(if(times = 0, bat_runs, 0))::BIGINT AS lost_runs,
       sum(if(times = 0, 0, bat_runs * (times - 1)))::BIGINT AS surplus_runs,
       sum(bat_runs * times)::BIGINT AS reported_runs
FROM weighted
GROUP BY striker
