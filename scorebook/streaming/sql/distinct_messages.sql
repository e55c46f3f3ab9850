SELECT DISTINCT *, coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0) AS team_runs FROM ball_feed
