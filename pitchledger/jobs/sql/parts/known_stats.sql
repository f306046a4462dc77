SELECT * FROM player_stats SEMI JOIN players USING (player_id)
