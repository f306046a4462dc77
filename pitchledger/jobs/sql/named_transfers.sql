SELECT trans_id, player_name, trans_date, trans_fee
FROM transfer_history
LEFT JOIN players USING (player_id)
