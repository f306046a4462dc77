WITH stats AS (
    FROM $states(player_stats, $stat_lines, stat_id, $runs) UNION ALL BY NAME FROM player_stats
),
totals AS (
    SELECT steps.run, ids.player_id, count(stats.player_id) AS stat_rows,
        coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(assists), 0)::BIGINT AS assists,
        coalesce(sum(mins_played), 0)::BIGINT AS minutes
    FROM (SELECT DISTINCT player_id FROM stats WHERE player_id IS NOT NULL) AS ids
    JOIN (FROM $runs UNION ALL SELECT NULL) AS steps ON true
    LEFT JOIN stats ON stats.player_id = ids.player_id AND stats.run IS NOT DISTINCT FROM steps.run
    GROUP BY ALL
)
SELECT run AS delivery_id, * EXCLUDE (run)
FROM totals
QUALIFY [stat_rows, goals, assists, minutes] <> lag([stat_rows, goals, assists, minutes])
    OVER (PARTITION BY player_id ORDER BY run NULLS FIRST)
