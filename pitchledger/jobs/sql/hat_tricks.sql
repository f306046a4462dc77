SELECT * FROM player_stats WHERE goals > 2
