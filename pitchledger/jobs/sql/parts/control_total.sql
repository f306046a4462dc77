SELECT '$1' AS table_name, count(*) AS row_count, max($3) AS max_key,
    coalesce(sum($4), 0)::DECIMAL(28,2) AS value_total
FROM $2
