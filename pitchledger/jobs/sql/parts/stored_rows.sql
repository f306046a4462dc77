-- One row for every row that is stored after each of the runs $1.
WITH stat_states AS $states(player_stats, $stat_lines, stat_id, $1),
transfer_states AS $states(transfer_history, $transfer_lines, trans_id, $1)
SELECT run, 'Teams' AS table_name FROM $states(teams, $team_lines, team_id, $1)
UNION ALL SELECT run, 'Players' FROM $states(players, $player_lines, player_id, $1)
UNION ALL SELECT run, 'Matches' FROM $states(league_matches, $match_lines, match_id, $1)
UNION ALL SELECT run, 'Player Stats' FROM $checked(stat_states, $1) WHERE NOT is_orphan
UNION ALL SELECT run, 'Player Transfers' FROM $checked(transfer_states, $1) WHERE NOT is_orphan
