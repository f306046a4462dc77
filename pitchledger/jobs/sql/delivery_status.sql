SELECT delivery_id, (received IS NOT NULL)::INTEGER AS is_complete, received,
    $sent(teams_feed) AS teams_feed_lines, $sent(players_feed) AS players_feed_lines,
    $sent(matches_feed) AS matches_feed_lines, $sent(stats_feed) AS stats_feed_lines,
    $sent(transfers_feed) AS transfers_feed_lines
FROM (SELECT delivery_id FROM $feed_fields UNION SELECT delivery_id FROM deliveries) AS known
LEFT JOIN $receipts USING (delivery_id)
