-- A script to start from; it is run when no other is given.

SELECT trans_id, seller.team_id, seller.team_name, buyer.team_id, buyer.team_name
FROM cleaned_transfer_history
LEFT JOIN cleaned_teams AS seller ON seller.team_id = from_team_id
LEFT JOIN cleaned_teams AS buyer ON buyer.team_id = to_team_id;

SELECT player_id, sum(goals) AS "Total Goals"
FROM cleaned_player_stats
GROUP BY player_id;

SELECT team_name || '; ' || country AS label
FROM cleaned_teams
