SELECT DISTINCT delivery_id AS run FROM deliveries
