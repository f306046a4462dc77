SELECT * FROM transfer_history SEMI JOIN players USING (player_id)
