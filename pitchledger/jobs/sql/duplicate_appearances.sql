SELECT player_id, match_id, count(*) AS stat_rows, last_stat_id,
    coalesce(sum(goals) FILTER (stat_id < last_stat_id), 0)::BIGINT AS surplus_goals,
    coalesce(sum(mins_played) FILTER (stat_id < last_stat_id), 0)::BIGINT AS surplus_minutes
FROM (
    SELECT *, max(stat_id) OVER (PARTITION BY player_id, match_id) AS last_stat_id
    FROM player_stats
)
WHERE player_id IS NOT NULL AND match_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
