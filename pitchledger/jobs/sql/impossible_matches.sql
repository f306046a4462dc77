SELECT *, 'Team plays itself' AS reason FROM league_matches WHERE home_team_id = away_team_id
UNION ALL
SELECT *, 'Score is negative' FROM league_matches WHERE least(home_team_score, away_team_score) < 0
UNION ALL
SELECT *, 'Only one score is given' FROM league_matches
WHERE list_count([home_team_score, away_team_score]) = 1
