WITH b AS (SELECT * FROM ({{deliveries_with_runs}}) WHERE match_id IS NOT NULL AND innings_no IS NOT NULL),
batters AS (
    SELECT DISTINCT match_id, innings_no, unnest([striker, non_striker, player_out]) AS player_id FROM b
),
batting AS (
    SELECT match_id, innings_no, striker AS player_id, sum(bat_runs)::BIGINT AS runs,
           count(*) FILTER (wides = 0) AS balls,
           count(*) FILTER (runs_scored = 4) AS fours,
           count(*) FILTER (runs_scored = 6) AS sixes
    FROM b GROUP BY ALL
),
outs AS (
    SELECT match_id, innings_no, player_out AS player_id, count(*) AS times,
           min(lower(trim(out_type, ' '))) AS how_out
    FROM b GROUP BY ALL
)
SELECT match_id, innings_no, player_id, coalesce(batting.runs, 0) AS runs,
       coalesce(batting.balls, 0) AS balls, coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
       100 * batting.runs / nullif(batting.balls, 0) AS strike_rate,
       times IS NOT NULL AS dismissed, how_out
FROM batters
LEFT JOIN batting USING (match_id, innings_no, player_id)
LEFT JOIN outs USING (match_id, innings_no, player_id)
WHERE player_id IS NOT NULL
