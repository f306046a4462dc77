WITH after_runs AS $states(players, $player_lines, player_id, $runs),
states AS (
    SELECT *, struct_pack(
        player_id, team_id, player_name, "position", birthdate, nationality, contract_until,
        market_value
    ) AS state
    FROM (FROM after_runs UNION ALL BY NAME FROM players)
),
steps AS (
    SELECT run, delivery_id IS NOT DISTINCT FROM run AS is_delivered, state,
        lag(state) OVER (PARTITION BY player_id ORDER BY run NULLS FIRST) AS earlier
    FROM states
)
SELECT run AS delivery_id, unnest(earlier),
    CASE WHEN is_delivered THEN 'Updated' ELSE 'Deleted' END AS operation,
    received AS "Time"
FROM steps
JOIN $receipts ON delivery_id = run
WHERE earlier IS NOT NULL AND (NOT is_delivered OR earlier IS DISTINCT FROM state)
