SELECT * FROM $transfer_lines WHERE delivery_id IN $runs
