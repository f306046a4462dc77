-- Table $1 after the typed CSV records $2. $3 is its key.
SELECT * FROM (SELECT * FROM $1 UNION ALL BY NAME SELECT * FROM $2)
QUALIFY row_number() OVER (PARTITION BY $3 ORDER BY folder DESC NULLS LAST, line_id DESC) = 1
