SELECT country, count(*) AS players, sum(market_value) AS market_value
FROM players
JOIN teams USING (team_id)
GROUP BY country
