WITH merged AS $merged($1, $2, $3),
delivered AS (SELECT * EXCLUDE (line_id, delivery_id) FROM merged WHERE line_id IS NOT NULL),
sizes AS (
    SELECT (SELECT count(*) FROM $1) AS before, (SELECT count(*) FROM merged) AS after,
        (SELECT count(*) FROM delivered) AS sent,
        (SELECT count(*) FROM (FROM delivered INTERSECT FROM $1)) AS same
)
SELECT '$1' AS table_name, after - before AS new_keys, sent - same - new_keys AS changed_keys,
    same AS unchanged_keys, after - sent AS undelivered_keys
FROM sizes
