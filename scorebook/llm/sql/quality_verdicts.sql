WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeated FROM windows),
covered AS (
    SELECT doc_id, count(*) AS n
    FROM (SELECT doc_id FROM repeats
          QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING))
    GROUP BY doc_id
),
lettered AS (
    SELECT *, regexp_replace(lower(line), '[^\p{L}\p{M}]+', '', 'g') AS letters
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(lines) AS line FROM texts)
    WHERE regexp_matches(line, '\p{L}')
),
boilerplate AS (
    SELECT doc_id, count(*) AS n, sum(length(line)) AS chars
    FROM (SELECT * FROM lettered
          QUALIFY count(DISTINCT content) OVER (PARTITION BY source, letters)
              > greatest(5, least(1000, 0.005 * count(DISTINCT content) OVER (PARTITION BY source))))
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(boilerplate.n, 0) AS n_removed_lines,
           100 * (length(body) - coalesce(chars, 0)) < 30 * length(body) AS depleted
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN boilerplate USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, depleted), NOT (base_failed OR depleted) AS kept,
       n_removed_lines, depleted
FROM measured
