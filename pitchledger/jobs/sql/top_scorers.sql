SELECT player_id, player_name, sum(goals)::BIGINT AS totalgoals
FROM player_stats
JOIN players USING (player_id)
GROUP BY 1, 2
QUALIFY totalgoals = max(totalgoals) OVER ()
