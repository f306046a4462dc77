SELECT player_id, sum(yellow_cards)::BIGINT AS yellows, sum(red_cards)::BIGINT AS reds
FROM $known_stats
GROUP BY player_id
