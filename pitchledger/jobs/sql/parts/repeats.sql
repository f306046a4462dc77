SELECT '$1' AS feed, delivery_id, $3 AS row_id, sum(copies)::BIGINT AS lines,
    max(last_copy) AS kept_line_id, count(*) AS versions
FROM (
    SELECT * EXCLUDE (line_id), count(*) AS copies, max(line_id) AS last_copy FROM $2 GROUP BY ALL
)
GROUP BY ALL
HAVING sum(copies) > 1
