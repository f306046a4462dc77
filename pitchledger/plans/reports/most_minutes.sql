-- All players tied for the most minutes played. Tied namesakes give equal rows.
WITH playing_time AS (
    SELECT player_name, totalminutes
    FROM (
        SELECT player_id, sum(mins_played) AS totalminutes
        FROM cleaned_player_stats
        GROUP BY player_id
    )
    JOIN cleaned_players USING (player_id)
)
SELECT *
FROM playing_time
WHERE totalminutes = (SELECT max(totalminutes) FROM playing_time)
