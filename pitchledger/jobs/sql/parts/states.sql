-- Table $1 after each run in $4, given its typed lines $2 and its key $3. Orphans are still in.
SELECT * FROM (
    SELECT * FROM $1
    UNION ALL BY NAME SELECT * FROM $2 WHERE delivery_id IN (SELECT run FROM $4)
)
JOIN $4 ON delivery_id IS NULL OR delivery_id <= run
QUALIFY row_number() OVER (
    PARTITION BY run, $3 ORDER BY delivery_id DESC NULLS LAST, line_id DESC
) = 1
