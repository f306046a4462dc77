SELECT DISTINCT delivery_id, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS received FROM deliveries
