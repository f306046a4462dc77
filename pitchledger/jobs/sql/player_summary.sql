SELECT * FROM $summary(players, player_stats, transfer_history, teams)
