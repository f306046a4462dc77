SELECT trans_id, player_id, to_team_id AS team_id, trans_date AS joined_on,
    lead(trans_date) OVER career AS left_on,
    greatest(coalesce(left_on, DATE '2025-01-01') - trans_date, 0)::INTEGER AS days,
    coalesce(lead(from_team_id) OVER career <> to_team_id, false)::INTEGER AS chain_break
FROM $known_transfers
WHERE trans_date IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY trans_date, trans_id)
