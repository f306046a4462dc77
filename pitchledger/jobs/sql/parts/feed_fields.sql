SELECT *, $as_text(raw_text) IS NULL AS is_missing, $typed_text(column_name, raw_text) AS typed
FROM (
    $cells(teams_feed) UNION ALL $cells(players_feed) UNION ALL $cells(matches_feed)
    UNION ALL $cells(stats_feed) UNION ALL $cells(transfers_feed)
)
