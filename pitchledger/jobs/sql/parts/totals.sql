SELECT *,
    (TotalMinutesPlayed - rest) // 90 || ' match ' || rest || ' mins' AS EstimatedMatchesPlayed
FROM (
    SELECT player_id,
        coalesce(sum(goals), 0)::BIGINT AS TotalGoals,
        coalesce(sum(assists), 0)::BIGINT AS TotalAssists,
        coalesce(sum(mins_played), 0)::BIGINT AS TotalMinutesPlayed,
        avg(mins_played) AS AverageMinutesPlayed,
        (TotalMinutesPlayed > 300)::INTEGER AS PlayedOver300Min,
        (count(*) FILTER (goals >= 3) > 0)::INTEGER AS Scored3PlusGoalsInMatch,
        (TotalMinutesPlayed % 90 + 90) % 90 AS rest
    FROM $1
    GROUP BY player_id
)
