SELECT trans_id, trans_date, player_name, trans_fee,
    max(trans_fee) OVER (
        ORDER BY trans_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS previous_record
FROM transfer_history
JOIN players USING (player_id)
WHERE trans_date IS NOT NULL AND trans_fee IS NOT NULL
QUALIFY trans_fee = max(trans_fee) OVER (PARTITION BY trans_date)
    AND coalesce(trans_fee > previous_record, true)
