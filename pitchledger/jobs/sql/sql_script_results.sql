WITH deals AS (
    SELECT trans_id, s.team_id AS seller_id, s.team_name AS seller,
        b.team_id AS buyer_id, b.team_name AS buyer
    FROM $known_transfers
    LEFT JOIN teams AS s ON s.team_id = from_team_id
    LEFT JOIN teams AS b ON b.team_id = to_team_id
),
scorers AS (SELECT player_id, sum(goals) AS goals FROM $known_stats GROUP BY player_id),
labels AS (SELECT team_name || '; ' || country AS label FROM teams)
SELECT * FROM $column_profile(1, 1, trans_id, deals, trans_id)
UNION ALL $column_profile(1, 2, team_id, deals, seller_id)
UNION ALL $column_profile(1, 3, team_name, deals, seller)
UNION ALL $column_profile(1, 4, team_id, deals, buyer_id)
UNION ALL $column_profile(1, 5, team_name, deals, buyer)
UNION ALL $column_profile(2, 1, player_id, scorers, player_id)
UNION ALL $column_profile(2, 2, Total Goals, scorers, goals)
UNION ALL $column_profile(3, 1, label, labels, label)
