SELECT * FROM $latest(players, $player_lines, player_id)
