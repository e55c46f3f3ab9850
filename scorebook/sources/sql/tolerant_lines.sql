SELECT line_id, feed, map(list(column_name), list(nullif(coalesce(standard, legacy), 'NULL'))) AS cell
FROM ({{cells_by_name}})
GROUP BY ALL
