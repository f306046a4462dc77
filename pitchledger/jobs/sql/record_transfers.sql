SELECT player_name, trans_fee, seller.team_id AS from_team_id, seller.team_name AS from_team_name,
    buyer.team_id AS to_team_id, buyer.team_name AS to_team_name
FROM transfer_history AS deal
JOIN players USING (player_id)
LEFT JOIN teams AS seller ON seller.team_id = deal.from_team_id
LEFT JOIN teams AS buyer ON buyer.team_id = deal.to_team_id
QUALIFY trans_fee = max(trans_fee) OVER ()
ORDER BY player_name NULLS LAST
