WITH merged_transfers AS $merged(transfer_history, $transfer_lines, trans_id)
SELECT * EXCLUDE (line_id, delivery_id, checked_at, is_orphan)
FROM $checked(merged_transfers, $runs)
WHERE NOT is_orphan
