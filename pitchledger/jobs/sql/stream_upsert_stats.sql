SELECT * FROM $latest(player_stats, $stat_lines, stat_id)
