SELECT column_name, raw_text,
    CASE
        WHEN is_missing THEN 'missing'
        WHEN typed IS NULL THEN 'unreadable'
        WHEN contains(raw_text, '-') THEN 'yyyy-MM-dd'
        WHEN trim(raw_text, ' ') LIKE '__/%' THEN 'MM/dd/yyyy'
        ELSE 'yyyy/MM/dd'
    END AS form,
    TRY_CAST(typed AS DATE) AS parsed_date,
    count(*) AS lines
FROM $feed_fields
WHERE column_name IN ('dateofbirth', 'contractuntil', 'date', 'transferdate')
GROUP BY ALL
