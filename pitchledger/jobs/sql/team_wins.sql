SELECT team_name, home_wins AS totalhomewins, away_wins AS totalawaywins
FROM $team_records(league_matches)
ORDER BY home_wins DESC, away_wins DESC
