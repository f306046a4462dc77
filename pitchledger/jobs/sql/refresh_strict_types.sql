WITH faults AS (
    SELECT run, count(feed) AS unreadable_fields
    FROM $runs
    LEFT JOIN (FROM $feed_fields WHERE typed IS NULL AND NOT is_missing) ON delivery_id = run
    GROUP BY run
),
accepted AS (SELECT run FROM faults WHERE unreadable_fields = 0),
sizes AS (
    SELECT run AS state, table_name, count(*) AS size FROM $stored_rows(accepted) GROUP BY ALL
    UNION ALL SELECT NULL, 'Teams', count(*) FROM teams
    UNION ALL SELECT NULL, 'Players', count(*) FROM players
    UNION ALL SELECT NULL, 'Matches', count(*) FROM league_matches
    UNION ALL SELECT NULL, 'Player Stats', count(*) FROM player_stats
    UNION ALL SELECT NULL, 'Player Transfers', count(*) FROM transfer_history
)
SELECT run AS delivery_id, unreadable_fields, (unreadable_fields = 0)::INTEGER AS applied,
    coalesce(max(size) FILTER (table_name = 'Teams'), 0) AS team_rows,
    coalesce(max(size) FILTER (table_name = 'Players'), 0) AS player_rows,
    coalesce(max(size) FILTER (table_name = 'Matches'), 0) AS match_rows,
    coalesce(max(size) FILTER (table_name = 'Player Stats'), 0) AS stat_rows,
    coalesce(max(size) FILTER (table_name = 'Player Transfers'), 0) AS transfer_rows
FROM (SELECT *, max(run) FILTER (unreadable_fields = 0) OVER (ORDER BY run) AS latest FROM faults)
LEFT JOIN sizes ON state IS NOT DISTINCT FROM latest
GROUP BY ALL
