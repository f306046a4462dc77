SELECT player_id, avg(goals) AS mean_goals FROM $known_stats GROUP BY player_id
