WITH RECURSIVE links AS (
    SELECT unnest([player_id_a, player_id_b]) AS here, unnest([player_id_b, player_id_a]) AS there
    FROM $duplicate_players
),
reached AS (
    SELECT player_id AS origin, player_id FROM players
    UNION
    SELECT origin, there FROM reached JOIN links ON here = player_id WHERE origin < there
),
kept AS (SELECT player_id, min(origin) AS kept_id FROM reached GROUP BY player_id),
held AS (
    SELECT kept_id AS player_id, count(*) AS id_count,
        coalesce(sum(s.n), 0)::BIGINT AS stat_rows, coalesce(sum(t.n), 0)::BIGINT AS transfer_rows,
        coalesce(sum(s.goals), 0)::BIGINT AS goals
    FROM kept
    LEFT JOIN (SELECT player_id, count(*) AS n, sum(goals) AS goals FROM player_stats GROUP BY 1) s
        USING (player_id)
    LEFT JOIN (SELECT player_id, count(*) AS n FROM transfer_history GROUP BY 1) t USING (player_id)
    GROUP BY kept_id
)
SELECT player_id, player_name, team_id, id_count, stat_rows, transfer_rows, goals
FROM players JOIN held USING (player_id)
