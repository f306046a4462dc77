-- All players tied for the most goals.
WITH scorers AS (
    SELECT player_id, player_name, totalgoals
    FROM (SELECT player_id, sum(goals) AS totalgoals FROM cleaned_player_stats GROUP BY player_id)
    JOIN cleaned_players USING (player_id)
)
SELECT *
FROM scorers
WHERE totalgoals = (SELECT max(totalgoals) FROM scorers)
