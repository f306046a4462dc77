SELECT count(*) FROM $1 WHERE $1.delivery_id = known.delivery_id
