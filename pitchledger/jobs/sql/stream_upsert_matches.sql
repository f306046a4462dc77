SELECT * FROM $latest(league_matches, $match_lines, match_id)
