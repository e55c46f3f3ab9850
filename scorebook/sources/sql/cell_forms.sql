CASE WHEN data_type = 'VARCHAR' THEN nullif(cell, '')
     WHEN data_type = 'BOOLEAN' THEN if(lower(cell) IN ('true', 'false'), cell, NULL)
     WHEN data_type = 'DATE' THEN
         if(regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]\d\d?:\d\d.*)?'), try_cast(cell[:10] AS DATE)::VARCHAR, NULL)
     WHEN data_type LIKE 'DECIMAL%' THEN
         if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(cell AS DECIMAL(10, 2))::VARCHAR, NULL)
     WHEN NOT regexp_full_match(cell, '[+-]?\d+') THEN NULL
     WHEN data_type = 'INTEGER' THEN try_cast(cell AS INTEGER)::VARCHAR
     ELSE try_cast(cell AS BIGINT)::VARCHAR
END AS standard,
CASE WHEN data_type = 'BOOLEAN' AND cell IN ('0', '1') THEN cell
     WHEN data_type = 'DATE' AND regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') THEN
         try_strptime(cell, '%m/%d/%Y')::DATE::VARCHAR
END AS legacy
