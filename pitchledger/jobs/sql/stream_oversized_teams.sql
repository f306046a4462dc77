SELECT team_id, team_name, count(*) AS player_count
FROM $upsert_players
JOIN teams USING (team_id)
GROUP BY ALL
HAVING count(*) > 11
