WITH marked AS (
    SELECT *, (player_id IN (SELECT player_id FROM players)) IS NOT TRUE AS is_orphan
    FROM $stat_lines
)
SELECT line_id, delivery_id, stat_id, reason FROM $violations(marked)
