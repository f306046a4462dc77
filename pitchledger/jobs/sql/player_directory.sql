SELECT player_id, player_name AS name, "position", nationality FROM players
