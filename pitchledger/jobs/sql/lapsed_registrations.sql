SELECT *, 'Term has ended' AS reason, DATE '2025-01-01' AS checked_on
FROM players
WHERE team_id IS NOT NULL AND contract_until < DATE '2025-01-01'
