-- Column $2 of statement $1, which calls it $3; it is the column $5 of the rows $4.
SELECT $1 AS statement_no, $2 AS column_no, '$3' AS column_name, count(*) AS row_count,
    count($5) AS filled, count(DISTINCT $5) AS distinct_values
FROM $4
