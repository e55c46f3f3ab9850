WITH names AS ({{team_names_by_match}}),
kinds AS (SELECT *, {{dismissal_kinds}} FROM ball_by_ball)
SELECT b.* EXCLUDE (kind, settled) REPLACE (
           coalesce(batting.team_name, team_batting) AS team_batting,
           coalesce(bowling.team_name, team_bowling) AS team_bowling,
           {{implied_flags}},
           coalesce(b.match_date, matchdatesk, games.match_date) AS match_date,
           coalesce(matchdatesk, b.match_date, games.match_date) AS matchdatesk,
           coalesce(season, season_year) AS season),
       concat_ws(',',
           if(batting.team_name <> b.team_batting OR bowling.team_name <> b.team_bowling,
              'teams', NULL),
           if(kind IS DISTINCT FROM b.out_type, 'out_type', NULL),
           if(settled IS NOT NULL AND list_count([
                  b.caught, b.bowled, b.run_out, b.lbw, b.retired_hurt, b.stumped,
                  b.caught_and_bowled, b.hit_wicket, b.obstructingfeild, b.keeper_catch,
                  b.bowler_wicket]) < 11,
              'flags', NULL),
           if(b.season IS NULL AND season_year IS NOT NULL
                  OR (b.match_date IS NULL OR b.matchdatesk IS NULL)
                     AND coalesce(b.match_date, b.matchdatesk, games.match_date) IS NOT NULL,
              'dates', NULL)) AS repairs
FROM kinds b
LEFT JOIN ({{latest_matches}}) games ON games.match_id = b.match_id
LEFT JOIN names batting
    ON batting.match_id IS NOT DISTINCT FROM b.match_id AND batting.spelling = b.team_batting
LEFT JOIN names bowling
    ON bowling.match_id IS NOT DISTINCT FROM b.match_id AND bowling.spelling = b.team_bowling
