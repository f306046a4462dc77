SELECT p.player_id, team_id, market_value,
    coalesce(s.n, 0) AS stat_rows, coalesce(t.n, 0) AS transfer_rows,
    coalesce(updates, 0) AS updated_rows, coalesce(deletions, 0) AS deleted_rows
FROM $refreshed_players AS p
LEFT JOIN (SELECT player_id, count(*) AS n FROM $refreshed_stats GROUP BY 1) AS s
    ON s.player_id = p.player_id
LEFT JOIN (SELECT player_id, count(*) AS n FROM $sync_cleaned_transfers GROUP BY 1) AS t
    ON t.player_id = p.player_id
LEFT JOIN (
    SELECT player_id, count(*) FILTER (operation = 'Updated') AS updates,
        count(*) FILTER (operation = 'Deleted') AS deletions
    FROM $players_history
    GROUP BY 1
) AS h ON h.player_id IS NOT DISTINCT FROM p.player_id
