-- All players tied for the most goals plus assists.
-- A player whose goals, or whose assists, are all unknown has no total.
WITH contributors AS (
    SELECT player_id, player_name, goals + assists AS totalcontributions
    FROM (
        SELECT player_id, sum(goals) AS goals, sum(assists) AS assists
        FROM cleaned_player_stats
        GROUP BY player_id
    )
    JOIN cleaned_players USING (player_id)
)
SELECT *
FROM contributors
WHERE totalcontributions = (SELECT max(totalcontributions) FROM contributors)
