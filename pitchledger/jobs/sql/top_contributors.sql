SELECT player_id, player_name, (sum(goals) + sum(assists))::BIGINT AS totalcontributions
FROM player_stats
JOIN players USING (player_id)
GROUP BY 1, 2
QUALIFY totalcontributions = max(totalcontributions) OVER ()
