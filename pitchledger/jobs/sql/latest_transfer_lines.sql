SELECT DISTINCT ON (trans_id) * FROM $transfer_lines ORDER BY delivery_id DESC, line_id DESC
