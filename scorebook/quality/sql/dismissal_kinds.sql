if(lower(trim(out_type, ' ')) IN ('', 'null', 'not out'), NULL,
   lower(trim(out_type, ' '))) AS kind,
CASE WHEN kind IS NULL AND player_out IS NULL THEN 'nobody'
     WHEN kind IN ('bowled', 'caught', 'caught and bowled', 'hit wicket',
                   'keeper catch', 'lbw', 'obstructing the field', 'retired hurt',
                   'run out', 'stumped') THEN kind
END AS settled
