kind AS out_type,
coalesce(caught, settled IN ('caught', 'keeper catch')) AS caught,
coalesce(bowled, settled = 'bowled') AS bowled,
coalesce(run_out, settled = 'run out') AS run_out,
coalesce(lbw, settled = 'lbw') AS lbw,
coalesce(retired_hurt, settled = 'retired hurt') AS retired_hurt,
coalesce(stumped, settled = 'stumped') AS stumped,
coalesce(caught_and_bowled, settled = 'caught and bowled') AS caught_and_bowled,
coalesce(hit_wicket, settled = 'hit wicket') AS hit_wicket,
coalesce(obstructingfeild, settled = 'obstructing the field') AS obstructingfeild,
coalesce(keeper_catch, settled = 'keeper catch') AS keeper_catch,
coalesce(bowler_wicket,
         settled NOT IN ('nobody', 'run out', 'retired hurt', 'obstructing the field'))
    AS bowler_wicket
