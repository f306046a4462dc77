-- DuckDB's levenshtein counts bytes, so the two names are compared code point by code point.
WITH people AS (
    SELECT *, lower(trim(player_name, ' ')) AS name FROM players WHERE trim(player_name, ' ') <> ''
)
SELECT a.player_id AS player_id_a, b.player_id AS player_id_b,
    (a.name <> b.name)::INTEGER AS name_distance
FROM people AS a
JOIN people AS b USING (birthdate, nationality)
WHERE a.player_id < b.player_id
    AND list_bool_or(list_transform(
        range(length(a.name) + 1),
        lambda n: left(a.name, n) = left(b.name, n) AND (
            substr(a.name, n + 2) IN (substr(b.name, n + 1), substr(b.name, n + 2))
            OR substr(a.name, n + 1) = substr(b.name, n + 2)
        )
    ))
