SELECT * REPLACE (
    $as_text(team_name) AS team_name, $as_text(home_city) AS home_city,
    $as_text(manager_name) AS manager_name, $as_text(stadium_name) AS stadium_name,
    $as_text(country) AS country
)
FROM teams
