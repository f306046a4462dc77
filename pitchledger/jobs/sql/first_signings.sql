SELECT to_team_id, min(trans_date) AS first_signing
FROM transfer_history
WHERE to_team_id IS NOT NULL
GROUP BY to_team_id
