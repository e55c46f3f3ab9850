SELECT *, {{cell_forms}}
FROM (
    SELECT line_id, feed, file_name, line_no, column_name, position, data_type, cells[position] AS cell
    FROM ({{data_line_cells}}) JOIN ({{feed_columns}}) USING (feed)
)
