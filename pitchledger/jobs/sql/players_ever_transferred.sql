SELECT player_id, player_name,
    EXISTS (FROM transfer_history AS t WHERE t.player_id = p.player_id)::INTEGER AS has_transfers
FROM players AS p
