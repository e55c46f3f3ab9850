SELECT *,
       [regexp_replace(piece[:-2], '^"([^"]*)"$', '\1')
        FOR piece IN regexp_extract_all(
            regexp_replace(line_text, '\r$', '') || ',', '"[^"]*",|[^,]*,')] AS cells
FROM csv_lines
