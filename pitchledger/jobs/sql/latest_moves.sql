SELECT player_id, player_name, max(trans_date) AS last_moved
FROM players
LEFT JOIN transfer_history USING (player_id)
GROUP BY ALL
