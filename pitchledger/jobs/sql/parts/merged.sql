-- Table $1 after all complete deliveries, given its typed lines $2 and its key $3.
SELECT * FROM (
    SELECT * FROM $1 UNION ALL BY NAME SELECT * FROM $2 WHERE delivery_id IN $runs
)
QUALIFY row_number() OVER (PARTITION BY $3 ORDER BY delivery_id DESC NULLS LAST, line_id DESC) = 1
