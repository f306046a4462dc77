SELECT 'teams' AS table_name, count(*) AS row_count FROM teams
UNION ALL SELECT 'players', count(*) FROM players
UNION ALL SELECT 'league_matches', count(*) FROM league_matches
UNION ALL SELECT 'player_stats', count(*) FROM player_stats
UNION ALL SELECT 'transfer_history', count(*) FROM transfer_history
