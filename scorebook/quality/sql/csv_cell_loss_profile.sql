SELECT feed, column_name, count(line_id) AS data_lines,
       count(line_id) FILTER (coalesce(cell, '') = '') AS empty_cells,
       count(*) FILTER (cell <> '' AND standard IS NULL) AS lost_cells,
       count(*) FILTER (standard IS NULL AND (legacy IS NOT NULL OR cell = 'NULL')) AS legacy_cells
FROM ({{feed_columns}}) LEFT JOIN ({{cells_by_position}}) USING (feed, column_name)
GROUP BY feed, column_name
