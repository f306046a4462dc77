SELECT * FROM league_matches EXCEPT SELECT * FROM $upsert_matches
