SELECT * EXCLUDE (line_id, delivery_id) FROM $merged(players, $player_lines, player_id)
