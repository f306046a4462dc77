WITH marked AS (
    SELECT *, (player_id IN (SELECT player_id FROM players)) IS NOT TRUE AS is_orphan
    FROM player_stats
)
SELECT * EXCLUDE (is_orphan) FROM $violations(marked)
