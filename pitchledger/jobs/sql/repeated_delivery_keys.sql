SELECT * FROM $repeats(teams_feed, $team_lines, team_id)
UNION ALL $repeats(players_feed, $player_lines, player_id)
UNION ALL $repeats(matches_feed, $match_lines, match_id)
UNION ALL $repeats(stats_feed, $stat_lines, stat_id)
UNION ALL $repeats(transfers_feed, $transfer_lines, trans_id)
