SELECT '$1' AS table_name, (SELECT count(*) FROM $2) AS old_count, count(*) AS new_count FROM $3
