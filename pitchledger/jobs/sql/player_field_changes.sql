WITH cells AS (
    SELECT delivery_id, column_name,
        to_json(earlier) ->> column_name AS was, to_json(state) ->> column_name AS now
    FROM (SELECT *, unnest(json_keys(to_json(state))) AS column_name FROM $player_steps)
    WHERE earlier IS NOT NULL
)
SELECT delivery_id, column_name,
    count(*) FILTER (was IS NULL AND now IS NOT NULL) AS filled,
    count(*) FILTER (was IS NOT NULL AND now IS NULL) AS cleared,
    count(*) FILTER (was <> now) AS altered
FROM (
    SELECT run AS delivery_id, unnest([
        'team_id', 'player_name', 'position', 'birthdate', 'nationality', 'contract_until',
        'market_value'
    ]) AS column_name
    FROM $runs
)
LEFT JOIN cells USING (delivery_id, column_name)
GROUP BY ALL
