SELECT line_id, feed, file_name, line_no,
       if(bool_or(cell IS NULL), 'short', 'bad_cell') AS reason,
       first(column_name ORDER BY cell IS NOT NULL, position) AS bad_column
FROM ({{cells_by_position}})
WHERE cell IS NULL OR (cell <> '' AND standard IS NULL AND legacy IS NULL AND cell <> 'NULL')
GROUP BY line_id, feed, file_name, line_no
