SELECT player_id, $rounded(100 * scoring, appearances, 100) AS scoring_percentage
FROM (
    SELECT player_id, count(*) FILTER (goals > 0) AS scoring, count(*) AS appearances
    FROM $known_stats
    GROUP BY player_id
)
