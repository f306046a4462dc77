SELECT feed, delivery_id, count(DISTINCT line_id) AS lines,
    count(*) FILTER (is_missing AND feed || '.' || column_name IN (
        'teams_feed.teamid', 'players_feed.playerid', 'matches_feed.matchid', 'stats_feed.statid',
        'transfers_feed.transferid'
    )) AS keyless_lines,
    count(DISTINCT line_id) FILTER (typed IS NULL AND NOT is_missing) AS unreadable_lines
FROM $feed_fields
GROUP BY ALL
