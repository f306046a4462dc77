-- The lines of the known CSV files, with their fields, their header's names and their kind.
SELECT *, first(fields) OVER file AS names,
    CASE
        WHEN row_number() OVER file = 1 THEN 'header'
        WHEN line_text = '' THEN 'empty'
        WHEN len(fields) BETWEEN 1 AND len(names) THEN 'record'
        ELSE 'broken'
    END AS kind
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+')
        THEN list_transform(
            regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",\r\n]*)', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) ELSE [] END AS fields
    FROM csv_lines
    JOIN $csv_files USING (file_name)
)
WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_id)
