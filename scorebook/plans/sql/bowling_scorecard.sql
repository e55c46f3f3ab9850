WITH b AS (
    SELECT *, count(*) FILTER (legal) OVER spell_over >= 6 AND bool_and(cost = 0) OVER spell_over AS maiden
    FROM ({{deliveries_with_runs}})
    WHERE match_id IS NOT NULL AND innings_no IS NOT NULL AND bowler IS NOT NULL
    WINDOW spell_over AS (PARTITION BY match_id, innings_no, bowler, over_id)
)
SELECT match_id, innings_no, bowler,
       count(*) FILTER (legal) AS legal_balls,
       sum(cost)::BIGINT AS runs_conceded,
       count(*) FILTER (bowler_wicket) AS wickets,
       count(DISTINCT over_id) FILTER (maiden) AS maidens,
       6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM b
GROUP BY match_id, innings_no, bowler
