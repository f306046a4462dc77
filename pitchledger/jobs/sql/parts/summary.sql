-- The summary of the players $1, given the stats $2, the transfers $3 and the teams $4.
WITH arrivals AS (
    SELECT player_id, country, min(trans_date) AS joined
    FROM $3 JOIN $4 ON team_id = to_team_id
    GROUP BY ALL
)
SELECT p.player_id, player_name, team_name,
    coalesce(TotalGoals, 0) AS TotalGoals,
    coalesce(TotalAssists, 0) AS TotalAssists,
    CASE WHEN s.player_id IS NULL THEN 0 ELSE AverageMinutesPlayed END AS AverageMinutesPlayed,
    coalesce(PlayedOver300Min, 0) AS PlayedOver300Min,
    coalesce(DATE '2025-01-01' - birthdate BETWEEN 9125 AND 10950, false)::INTEGER
        AS AgeBetween25And30,
    coalesce(Scored3PlusGoalsInMatch, 0) AS Scored3PlusGoalsInMatch,
    coalesce(EstimatedMatchesPlayed, '0') AS EstimatedMatchesPlayed,
    coalesce('France' IN (t.country, france.country), false)::INTEGER AS PlayedInFrance,
    france.joined AS DateJoinedFrenchTeam,
    coalesce('Italy' IN (t.country, italy.country), false)::INTEGER AS PlayedInItaly,
    italy.joined AS DateJoinedItalianTeam
FROM $1 AS p
LEFT JOIN $4 AS t ON t.team_id = p.team_id
LEFT JOIN $totals($2) AS s ON s.player_id = p.player_id
LEFT JOIN arrivals AS france ON france.player_id = p.player_id AND france.country = 'France'
LEFT JOIN arrivals AS italy ON italy.player_id = p.player_id AND italy.country = 'Italy'
