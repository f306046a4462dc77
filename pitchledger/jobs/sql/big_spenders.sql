SELECT to_team_id AS team_id, sum(trans_fee)::DECIMAL(28,2) AS spent
FROM transfer_history
WHERE to_team_id IS NOT NULL AND trans_fee > 0
GROUP BY to_team_id
QUALIFY spent > avg(spent) OVER ()
