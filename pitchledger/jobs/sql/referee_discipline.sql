SELECT *, (yellow_cards + red_cards) / match_count AS cards_per_match
FROM (
    SELECT referee, count(DISTINCT match_id) AS match_count,
        coalesce(sum(yellow_cards), 0)::BIGINT AS yellow_cards,
        coalesce(sum(red_cards), 0)::BIGINT AS red_cards
    FROM league_matches
    LEFT JOIN $repaired($known_stats) USING (match_id)
    WHERE referee IS NOT NULL
    GROUP BY referee
)
