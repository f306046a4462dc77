SELECT playerid AS player_id, delivery_id, lag(teamid) OVER snapshots AS old_team_id,
    teamid AS new_team_id
FROM (
    SELECT * FROM players_feed
    WHERE playerid IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY playerid, delivery_id)
)
WINDOW snapshots AS (PARTITION BY playerid ORDER BY delivery_id)
QUALIFY row_number() OVER snapshots > 1 AND old_team_id IS DISTINCT FROM new_team_id
