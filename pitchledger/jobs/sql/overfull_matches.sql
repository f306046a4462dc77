SELECT *, 'Match has more than 22 appearances' AS reason
FROM league_matches
WHERE match_id IN (SELECT match_id FROM player_stats GROUP BY 1 HAVING count(*) > 22)
