SELECT * EXCLUDE (line_id) FROM $csv_players
