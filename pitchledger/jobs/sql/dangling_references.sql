SELECT * FROM $dangling(players, team_id, teams)
UNION ALL $dangling(league_matches, home_team_id, teams)
UNION ALL $dangling(league_matches, away_team_id, teams)
UNION ALL $dangling(transfer_history, from_team_id, teams)
UNION ALL $dangling(transfer_history, to_team_id, teams)
UNION ALL $dangling(player_stats, match_id, league_matches)
