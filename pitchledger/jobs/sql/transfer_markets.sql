WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([from_team_id, to_team_id]) AS here,
        unnest([to_team_id, from_team_id]) AS there
    FROM transfer_history
    WHERE trans_fee > 0 AND from_team_id IN (SELECT team_id FROM teams)
        AND to_team_id IN (SELECT team_id FROM teams)
),
reached AS (
    SELECT team_id AS origin, team_id FROM teams
    UNION
    SELECT origin, there FROM reached JOIN links ON here = team_id WHERE origin < there
)
SELECT team_id, min(origin) AS market_id, count(*) OVER (PARTITION BY market_id) AS market_size
FROM reached
GROUP BY team_id
