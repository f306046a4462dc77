-- The stats $1, which carry is_orphan, once for each fault.
SELECT *, unnest(list_filter(
    CASE WHEN is_orphan THEN ['ForeignKeyViolation: player_id not present in players table']
    ELSE [
        CASE WHEN red_cards > 1 THEN 'Red Cards greater than 1, should be 1' END,
        CASE WHEN yellow_cards > 2 THEN 'Yellow Cards greater than 2, should be maximum 2' END,
        CASE WHEN yellow_cards = 2 AND coalesce(red_cards, 0) <> 1
            THEN 'If there are any yellow cards = 2, then player should have a red card' END
    ] END,
    lambda fault: fault IS NOT NULL
)) AS reason
FROM $1
