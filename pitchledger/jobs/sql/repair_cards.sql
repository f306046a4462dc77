SELECT * FROM $repaired(player_stats)
