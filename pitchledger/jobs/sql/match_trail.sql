SELECT * FROM league_matches UNION ALL BY NAME SELECT * FROM $match_lines
