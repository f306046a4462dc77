SELECT team_name, $rounded(years, born, 10) AS average_age
FROM (
    SELECT team_name, sum($age(birthdate)) AS years, count(birthdate) AS born
    FROM players
    JOIN teams USING (team_id)
    GROUP BY team_name
)
ORDER BY average_age DESC NULLS FIRST
