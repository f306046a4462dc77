SELECT line_id, delivery_id, statid AS stat_id, playerid AS player_id, admitted_delivery_id
FROM stats_feed
LEFT JOIN (SELECT playerid, min(delivery_id) AS admitted_delivery_id FROM players_feed GROUP BY 1)
    USING (playerid)
WHERE playerid IS NOT NULL AND playerid NOT IN (SELECT player_id FROM players)
    AND (admitted_delivery_id IS NULL OR admitted_delivery_id > delivery_id)
