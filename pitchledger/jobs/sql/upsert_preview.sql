SELECT * FROM $preview(teams, $team_lines, team_id)
UNION ALL $preview(players, $player_lines, player_id)
UNION ALL $preview(league_matches, $match_lines, match_id)
UNION ALL $preview(player_stats, $stat_lines, stat_id)
UNION ALL $preview(transfer_history, $transfer_lines, trans_id)
