WITH lines AS $split_lines,
cells AS (
    SELECT folder, file_name, lower(name) AS column_name, fields[list_position(names, name)] AS raw
    FROM (SELECT *, unnest(expected) AS name FROM lines WHERE kind = 'record')
),
unreadable AS (
    SELECT folder, file_name, count(*) AS faults
    FROM cells
    WHERE $as_text(raw) IS NOT NULL AND $typed_text(column_name, raw) IS NULL
    GROUP BY ALL
)
SELECT folder, file_name,
    coalesce(array_to_string(lacking, ','), '') AS missing_columns,
    (len(names) - len(expected) + len(lacking))::INTEGER AS extra_columns,
    count(*) FILTER (kind = 'record') AS records,
    count(*) FILTER (kind = 'empty') AS empty_lines,
    count(*) FILTER (kind = 'broken') AS broken_lines,
    count(*) FILTER (kind = 'record' AND len(fields) < len(names)) AS short_records,
    coalesce(faults, 0) AS unreadable_fields
FROM (SELECT *, list_filter(expected, lambda e: NOT list_contains(names, e)) AS lacking FROM lines)
LEFT JOIN unreadable USING (folder, file_name)
GROUP BY ALL
