SELECT *, 'Team has more than 11 players' AS reason
FROM teams
WHERE (SELECT count(*) FROM players WHERE players.team_id = teams.team_id) > 11
