SELECT * FROM players QUALIFY market_value = max(market_value) OVER ()
