SELECT line_id, transferid AS trans_id, received
FROM transfers_feed
LEFT JOIN $receipts USING (delivery_id)
