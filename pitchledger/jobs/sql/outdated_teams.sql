WITH latest AS (SELECT * FROM $receipts ORDER BY delivery_id DESC LIMIT 1),
snapshot AS (
    SELECT DISTINCT ON (team_id) * EXCLUDE (line_id, delivery_id)
    FROM $team_lines
    SEMI JOIN latest USING (delivery_id)
    ORDER BY line_id DESC
)
SELECT old.*,
    CASE WHEN team_id IN (SELECT team_id FROM snapshot) THEN 'Updated' ELSE 'Deleted' END
        AS operation,
    received AS "Time"
FROM (FROM teams EXCEPT FROM snapshot) AS old, latest
