SELECT * FROM match_info WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY match_sk DESC) = 1
