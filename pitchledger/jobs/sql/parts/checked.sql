-- The rows $1, each with the first run of $2 that sees it and whether its player is known then.
SELECT child.*, checked_at IS NOT NULL AND (known_from <= checked_at) IS NOT TRUE AS is_orphan
FROM (SELECT *, coalesce(delivery_id, (SELECT min(run) FROM $2)) AS checked_at FROM $1) AS child
LEFT JOIN (
    SELECT player_id, min(run) AS known_from
    FROM (
        SELECT player_id, (SELECT min(run) FROM $2) AS run FROM players
        UNION ALL SELECT playerid, run FROM players_feed JOIN $2 ON run = delivery_id
    )
    GROUP BY player_id
) USING (player_id)
