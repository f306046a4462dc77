SELECT CASE grouping(country, team_id) WHEN 0 THEN 'team' WHEN 1 THEN 'country' ELSE 'all' END
        AS level,
    country, team_id, count(*) AS player_count,
    coalesce(sum(market_value), 0)::DECIMAL(28,2) AS total_value,
    count(*) FILTER (year(contract_until) = 2025) AS expiring
FROM players
JOIN teams USING (team_id)
GROUP BY ROLLUP (country, team_id)
