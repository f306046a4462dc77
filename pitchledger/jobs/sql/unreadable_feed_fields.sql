SELECT feed, line_id, delivery_id, column_name, raw_text
FROM $feed_fields
WHERE typed IS NULL AND NOT is_missing
