SELECT line_id, feed, file_name, line_no, cells
FROM ({{line_cells}})
WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *\r?')
