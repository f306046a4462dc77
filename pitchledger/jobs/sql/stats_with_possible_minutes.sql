SELECT * REPLACE (CASE WHEN mins_played BETWEEN 0 AND 150 THEN mins_played END AS mins_played)
FROM player_stats
