SELECT year(trans_date)::INTEGER AS transfer_year, seller.country AS from_country,
    buyer.country AS to_country, count(*) AS transfers,
    count(DISTINCT player_id) AS distinct_players, sum(trans_fee)::DECIMAL(28,2) AS total_fee,
    max(trans_fee) AS top_fee
FROM $known_transfers
LEFT JOIN teams AS seller ON seller.team_id = from_team_id
LEFT JOIN teams AS buyer ON buyer.team_id = to_team_id
GROUP BY ALL
