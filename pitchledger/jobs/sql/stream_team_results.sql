WITH matches AS $latest(league_matches, $match_lines, match_id)
SELECT * EXCLUDE (team_name) FROM $team_records(matches)
