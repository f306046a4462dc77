SELECT team_id, team_name, stadium_name, stadium_capacity
FROM teams
QUALIFY stadium_capacity = max(stadium_capacity) OVER ()
