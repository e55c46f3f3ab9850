SELECT DISTINCT match_id, innings_no, over_id,
       (sum(team_runs) OVER this_over)::BIGINT AS over_runs,
       count(player_out) OVER this_over AS over_wickets,
       (sum(team_runs) OVER so_far)::BIGINT AS score,
       count(player_out) OVER so_far AS wickets_down,
       6 * score / nullif(count(*) FILTER (legal) OVER so_far, 0) AS run_rate
FROM ({{deliveries_with_runs}})
WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL
WINDOW this_over AS (PARTITION BY match_id, innings_no, over_id),
       so_far AS (PARTITION BY match_id, innings_no ORDER BY over_id)
