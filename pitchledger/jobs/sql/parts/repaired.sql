SELECT * REPLACE (
    CASE WHEN yellow_cards > 2 THEN 2 ELSE yellow_cards END AS yellow_cards,
    CASE WHEN red_cards > 1 OR yellow_cards >= 2 THEN 1 ELSE red_cards END AS red_cards
)
FROM $1
