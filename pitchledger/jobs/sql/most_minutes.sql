SELECT player_name, sum(mins_played)::BIGINT AS totalminutes
FROM player_stats
JOIN players USING (player_id)
GROUP BY player_id, player_name
QUALIFY totalminutes = max(totalminutes) OVER ()
