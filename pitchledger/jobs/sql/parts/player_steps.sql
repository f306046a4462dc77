-- Each stored or winning row of each player, with the row before it.
SELECT *, lag(state) OVER (PARTITION BY player_id ORDER BY delivery_id NULLS FIRST) AS earlier
FROM (
    SELECT player_id, delivery_id, struct_pack(
        team_id, player_name, "position", birthdate, nationality, contract_until, market_value
    ) AS state
    FROM (FROM players UNION ALL BY NAME FROM $player_lines WHERE delivery_id IN $runs)
    QUALIFY row_number() OVER (PARTITION BY player_id, delivery_id ORDER BY line_id DESC) = 1
)
