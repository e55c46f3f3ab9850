WITH cards AS (
    SELECT *, row_number() OVER (PARTITION BY bowler ORDER BY wickets DESC, runs_conceded) AS merit
    FROM ({{bowling_scorecard}})
    WHERE innings_no IN (1, 2)
)
SELECT bowler, count(*) AS innings,
       sum(cards.legal_balls)::BIGINT AS legal_balls,
       sum(cards.runs_conceded)::BIGINT AS runs_conceded,
       sum(cards.wickets)::BIGINT AS wickets,
       sum(cards.maidens)::BIGINT AS maidens,
       count(*) FILTER (cards.wickets >= 5) AS five_wicket_hauls,
       max(cards.wickets) AS best_wickets,
       max(cards.runs_conceded) FILTER (merit = 1) AS best_runs,
       sum(cards.runs_conceded) / nullif(sum(cards.wickets), 0) AS bowling_average,
       6 * sum(cards.runs_conceded) / nullif(sum(cards.legal_balls), 0) AS economy,
       sum(cards.legal_balls) / nullif(sum(cards.wickets), 0) AS balls_per_wicket
FROM cards
GROUP BY bowler
