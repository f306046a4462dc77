SELECT * EXCLUDE (line_id, delivery_id) FROM $merged(teams, $team_lines, team_id)
