SELECT *, 'ForeignKeyViolation: player_id not present in players table' AS reason
FROM transfer_history
ANTI JOIN players USING (player_id)
