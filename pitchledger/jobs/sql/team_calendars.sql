SELECT team_id, team_name, match_id, match_date
FROM league_matches
JOIN teams ON team_id IN (home_team_id, away_team_id)
