SELECT match_id, innings_no, sum(runs_scored)::BIGINT AS total_runs, avg(runs_scored) AS average_runs
FROM ({{legal_deliveries}})
GROUP BY ALL
