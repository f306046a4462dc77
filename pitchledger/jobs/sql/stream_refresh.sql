SELECT player_id, player_name, team_name, TotalGoals, TotalAssists, PlayedInFrance, PlayedInItaly
FROM $league_refresh
