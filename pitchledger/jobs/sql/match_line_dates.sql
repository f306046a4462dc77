SELECT line_id, "date" AS raw_text, $as_date("date") AS match_date FROM matches_feed
