SELECT * FROM player_stats WHERE red_cards >= 1 AND (yellow_cards IS NULL OR yellow_cards <> 2)
