SELECT team_id, count(*) AS row_count FROM players GROUP BY team_id HAVING count(team_id) > 11
