WITH deals AS $known_transfers
SELECT *, (spent - received)::DECIMAL(28,2) AS net_spend
FROM (
    SELECT team_id, team_name,
        (SELECT count(*) FROM deals WHERE to_team_id = team_id) AS signings,
        (SELECT count(*) FROM deals WHERE from_team_id = team_id) AS departures,
        coalesce((SELECT sum(trans_fee) FROM deals WHERE to_team_id = team_id), 0)::DECIMAL(28,2)
            AS spent,
        coalesce((SELECT sum(trans_fee) FROM deals WHERE from_team_id = team_id), 0)::DECIMAL(28,2)
            AS received
    FROM teams
)
