SELECT * FROM $latest(transfer_history, $transfer_lines, trans_id)
