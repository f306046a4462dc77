SELECT player_id, player_name, market_value
FROM players
ORDER BY market_value DESC NULLS FIRST, player_name NULLS LAST
