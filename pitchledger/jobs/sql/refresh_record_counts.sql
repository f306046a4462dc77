WITH lines AS (
    SELECT delivery_id AS run, 'Teams' AS table_name FROM teams_feed
    UNION ALL SELECT delivery_id, 'Players' FROM players_feed
    UNION ALL SELECT delivery_id, 'Matches' FROM matches_feed
    UNION ALL SELECT delivery_id, 'Player Stats' FROM stats_feed
    UNION ALL SELECT delivery_id, 'Player Transfers' FROM transfers_feed
)
SELECT run AS delivery_id, table_name,
    coalesce(sent, 0) AS old_count, coalesce(kept, 0) AS new_count
FROM (
    SELECT run,
        unnest(['Teams', 'Players', 'Matches', 'Player Stats', 'Player Transfers']) AS table_name
    FROM $runs
)
LEFT JOIN (SELECT *, count(*) AS sent FROM lines GROUP BY ALL) USING (run, table_name)
LEFT JOIN (SELECT *, count(*) AS kept FROM $stored_rows($runs) GROUP BY ALL) USING (run, table_name)
