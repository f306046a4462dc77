SELECT player_id, (sum(goals) + sum(assists))::BIGINT AS contributions
FROM $known_stats
GROUP BY player_id
