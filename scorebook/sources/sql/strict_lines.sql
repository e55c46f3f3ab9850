SELECT line_id, feed, file_name, map(list(column_name), list(standard)) AS cell
FROM ({{cells_by_position}})
GROUP BY ALL
