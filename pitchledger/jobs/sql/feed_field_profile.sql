SELECT feed, delivery_id, column_name, count(*) AS lines,
    count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (typed IS NULL AND NOT is_missing) AS unreadable,
    count(DISTINCT typed) AS distinct_values
FROM $feed_fields
GROUP BY ALL
