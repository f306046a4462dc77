WITH merged_stats AS $merged(player_stats, $stat_lines, stat_id)
SELECT * EXCLUDE (line_id, delivery_id, checked_at, is_orphan)
FROM $checked(merged_stats, $runs)
WHERE NOT is_orphan
