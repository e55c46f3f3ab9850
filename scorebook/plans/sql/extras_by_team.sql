SELECT season, lower(trim(team_name, ' ')) AS team,
       count(*) FILTER (legal) AS legal_balls,
       coalesce(sum(b.wides), 0)::BIGINT AS wides,
       coalesce(sum(b.legbyes), 0)::BIGINT AS legbyes,
       coalesce(sum(b.byes), 0)::BIGINT AS byes,
       coalesce(sum(b.noballs), 0)::BIGINT AS noballs,
       coalesce(sum(b.penalty), 0)::BIGINT AS penalty,
       6 * sum(team_runs - bat_runs) / nullif(legal_balls, 0) AS extras_per_over,
       sum(team_runs - bat_runs) / nullif(sum(team_runs), 0) AS share_of_runs
FROM ({{deliveries_with_runs}}) b
JOIN ({{team_names_by_match}}) n ON n.match_id IS NOT DISTINCT FROM b.match_id AND spelling = team_bowling
WHERE season IS NOT NULL AND team_bowling IS NOT NULL
GROUP BY 1, 2
