SELECT * FROM players ANTI JOIN player_stats USING (player_id)
