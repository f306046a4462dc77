SELECT player_id,
    coalesce((DATE '2025-01-01' - birthdate) / 365 BETWEEN 16 AND 21, false)::INTEGER AS is_youth
FROM players
