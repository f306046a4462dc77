SELECT * FROM $before_and_after(Teams, teams, teams)
UNION ALL $before_and_after(Players, players, players)
UNION ALL $before_and_after(Matches, league_matches, league_matches)
UNION ALL $before_and_after(Player Stats, player_stats, $known_stats)
UNION ALL $before_and_after(Player Transfers, transfer_history, $known_transfers)
