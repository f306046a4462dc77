-- Table $1 after all its typed lines $2, of complete deliveries or not. $3 is its key.
SELECT * EXCLUDE (line_id, delivery_id)
FROM (SELECT * FROM $1 UNION ALL BY NAME SELECT * FROM $2)
QUALIFY row_number() OVER (PARTITION BY $3 ORDER BY delivery_id DESC NULLS LAST, line_id DESC) = 1
