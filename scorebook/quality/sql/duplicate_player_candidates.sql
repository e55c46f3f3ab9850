WITH people AS (SELECT player_id, dob, replace(player_name, ' ', '') AS plain FROM ({{latest_players}}))
SELECT a.player_id AS player_a, b.player_id AS player_b, dob, levenshtein(a.plain, b.plain)::INTEGER AS distance
FROM people a JOIN people b USING (dob)
WHERE a.player_id < b.player_id AND a.plain <> '' AND b.plain <> '' AND levenshtein(a.plain, b.plain) <= 2
