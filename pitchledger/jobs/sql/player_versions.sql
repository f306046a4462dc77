SELECT player_id, unnest(state), (row_number() OVER versions)::INTEGER AS version_no,
    delivery_id AS valid_from, lead(delivery_id) OVER versions AS valid_to
FROM $player_steps
WHERE earlier IS DISTINCT FROM state
WINDOW versions AS (PARTITION BY player_id ORDER BY delivery_id NULLS FIRST)
