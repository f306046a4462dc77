SELECT '$1' AS feed, *
FROM (SELECT line_id, delivery_id, COLUMNS(* EXCLUDE (line_id, delivery_id))::VARCHAR FROM $1)
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (line_id, delivery_id))))
