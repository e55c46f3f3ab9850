WITH headers AS (
    SELECT feed, file_name, arg_min([lower(name) FOR name IN cells], line_id) AS names
    FROM ({{line_cells}}) WHERE line_no = 1 GROUP BY ALL
)
SELECT *, {{cell_forms}}
FROM (
    SELECT line_id, feed, file_name, column_name, data_type,
           cells[if(names IS NULL, position, list_position(names, column_name))] AS cell
    FROM ({{data_line_cells}}) JOIN ({{feed_columns}}) USING (feed) LEFT JOIN headers USING (feed, file_name)
)
