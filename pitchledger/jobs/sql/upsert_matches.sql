SELECT * EXCLUDE (line_id, delivery_id) FROM $merged(league_matches, $match_lines, match_id)
