SELECT *,
       coalesce(runs_scored, 0)::BIGINT AS bat_runs,
       coalesce(runs_scored, 0)::BIGINT + coalesce(extra_runs, 0) AS team_runs,
       coalesce(runs_scored, 0)::BIGINT + coalesce(wides, 0) + coalesce(noballs, 0) AS cost,
       coalesce(wides = 0 AND noballs = 0, false) AS legal,
       match_id IS NOT NULL AND innings_no IS NOT NULL AND over_id IS NOT NULL
           AND ball_id IS NOT NULL AS keyed
FROM ball_by_ball
