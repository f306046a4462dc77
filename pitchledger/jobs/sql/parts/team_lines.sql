SELECT line_id, delivery_id, teamid AS team_id, $as_text(teamname) AS team_name,
    $as_int(foundedyear) AS founded_year, $as_text(homecity) AS home_city,
    $as_text(managername) AS manager_name, $as_text(stadiumname) AS stadium_name,
    $as_int(stadiumcapacity) AS stadium_capacity, $as_text(country) AS country
FROM teams_feed
