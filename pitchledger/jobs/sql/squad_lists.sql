SELECT team_id, team_name, player_id, player_name FROM players JOIN teams USING (team_id)
