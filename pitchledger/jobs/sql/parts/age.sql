CASE WHEN $1 <= DATE '2025-01-01' THEN date_sub('year', $1, DATE '2025-01-01')
ELSE -date_sub('year', DATE '2025-01-01', $1) END
