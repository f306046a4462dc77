SELECT match_id, match_date, home.team_name AS home_team_name, away.team_name AS away_team_name
FROM league_matches
LEFT JOIN teams AS home ON home.team_id = home_team_id
LEFT JOIN teams AS away ON away.team_id = away_team_id
