WITH headers AS (
    SELECT *, string_split(lower(regexp_replace(line_text, '\r$', '')), ',') AS names
    FROM csv_lines WHERE line_no = 1
),
expected AS (SELECT feed, list(column_name ORDER BY position) AS wanted FROM ({{feed_columns}}) GROUP BY ALL)
SELECT line_id, feed, file_name, len(names)::INTEGER AS header_cells,
       list_min([i FOR i IN range(1, len(wanted) + 1) IF names[i] IS DISTINCT FROM wanted[i]])::INTEGER
           AS first_mismatch,
       CASE WHEN names = wanted THEN 'ok'
            WHEN names[1:len(wanted)] = wanted THEN 'wider'
            WHEN list_sort(names) = list_sort(wanted) THEN 'reordered'
            ELSE 'different' END AS status
FROM headers JOIN expected USING (feed)
