SELECT * FROM (
    SELECT match_id, innings_no, over_id, ball_id, unnest([
        if(NOT keyed, 'missing_key', NULL),
        if(over_id < 1 OR over_id > 20, 'over_range', NULL),
        if(runs_scored < 0 OR runs_scored > 6, 'runs_range', NULL),
        if(extra_runs <> wides::BIGINT + legbyes + byes + noballs + penalty, 'extras_sum', NULL),
        if(striker = non_striker, 'same_batter', NULL),
        if(player_out NOT IN (striker, non_striker), 'wrong_player_out', NULL),
        if(bowler_wicket AND player_out IS NULL, 'wicket_without_player', NULL)
    ]) AS rule
    FROM ({{deliveries_with_runs}})
)
WHERE rule IS NOT NULL
