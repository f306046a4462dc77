SELECT *, (rank() OVER (PARTITION BY season ORDER BY goals DESC))::INTEGER AS place
FROM (
    SELECT year(match_date - INTERVAL 6 MONTH)::INTEGER AS season, player_id, player_name,
        sum(goals)::BIGINT AS goals
    FROM $dated_appearances
    JOIN players USING (player_id)
    GROUP BY ALL
)
WHERE goals > 0
QUALIFY place <= 10
