-- All transfers at the highest fee, with the player and both clubs.
-- A club that is not in the teams has neither id nor name.
WITH record AS (
    SELECT max(top_fee) AS fee
    FROM (
        SELECT player_id, max(trans_fee) AS top_fee
        FROM cleaned_transfer_history
        GROUP BY player_id
    )
    SEMI JOIN cleaned_players USING (player_id)
),
deals AS (
    SELECT trans_id, player_id, from_team_id AS seller_id, to_team_id AS buyer_id, trans_fee
    FROM cleaned_transfer_history
    WHERE trans_fee = (SELECT fee FROM record)
)
SELECT
    player_name,
    trans_fee,
    seller.team_id AS from_team_id,
    seller.team_name AS from_team_name,
    buyer.team_id AS to_team_id,
    buyer.team_name AS to_team_name
FROM deals
JOIN cleaned_players USING (player_id)
LEFT JOIN cleaned_teams AS seller ON seller.team_id = seller_id
LEFT JOIN cleaned_teams AS buyer ON buyer.team_id = buyer_id
ORDER BY player_name NULLS LAST, trans_id
