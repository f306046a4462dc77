SELECT '$1' AS table_name, #1 AS row_id, '$2' AS column_name, $2 AS missing_id
FROM $1
WHERE $2 IS NOT NULL AND $2 NOT IN (SELECT #1 FROM $3)
