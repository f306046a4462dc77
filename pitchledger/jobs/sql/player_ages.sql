SELECT player_id, birthdate, $age(birthdate)::INTEGER AS age FROM players
