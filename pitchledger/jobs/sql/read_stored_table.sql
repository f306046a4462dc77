SELECT * FROM league_matches
