WITH b AS (SELECT * FROM ({{deliveries_with_runs}}) WHERE keyed),
falls AS (SELECT DISTINCT match_id, innings_no, over_id, ball_id FROM b WHERE player_out IS NOT NULL),
numbered AS (
    SELECT *, 1 + (
        SELECT count(*) FROM falls f
        WHERE f.match_id = b.match_id AND f.innings_no = b.innings_no
          AND (f.over_id < b.over_id OR f.over_id = b.over_id AND f.ball_id < b.ball_id)
    ) AS wicket_no
    FROM b
)
SELECT match_id, innings_no, wicket_no,
       least(min(striker), min(non_striker)) AS batter_a,
       greatest(max(striker), max(non_striker)) AS batter_b,
       sum(team_runs)::BIGINT AS runs,
       count(*) FILTER (legal) AS balls,
       count(player_out) > 0 AS broken,
       (sum(sum(team_runs)) OVER (PARTITION BY match_id, innings_no ORDER BY wicket_no))::BIGINT
           AS score_at_end
FROM numbered
GROUP BY match_id, innings_no, wicket_no
