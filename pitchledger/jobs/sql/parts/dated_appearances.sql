SELECT stats.*, match_date
FROM $known_stats AS stats
JOIN league_matches USING (match_id)
WHERE match_date IS NOT NULL
