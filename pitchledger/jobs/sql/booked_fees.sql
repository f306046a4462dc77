SELECT trans_id, coalesce(trans_fee, 0) AS booked_fee,
    (trans_fee IS NULL)::INTEGER AS is_undisclosed
FROM transfer_history
