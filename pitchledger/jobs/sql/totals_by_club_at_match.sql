WITH moves AS (
    SELECT player_id, trans_date, from_team_id, to_team_id,
        lead(trans_date) OVER career AS next_date, row_number() OVER career AS move_no
    FROM transfer_history
    WHERE trans_date IS NOT NULL
    WINDOW career AS (PARTITION BY player_id ORDER BY trans_date, trans_id)
),
spells AS (
    SELECT player_id, to_team_id AS team_id, trans_date AS since, next_date AS until FROM moves
    UNION ALL SELECT player_id, from_team_id, NULL, trans_date FROM moves WHERE move_no = 1
    UNION ALL SELECT player_id, team_id, NULL, NULL FROM players ANTI JOIN moves USING (player_id)
)
SELECT player_id, team_id, count(*) AS appearances, coalesce(sum(goals), 0)::BIGINT AS goals,
    coalesce(sum(assists), 0)::BIGINT AS assists, coalesce(sum(mins_played), 0)::BIGINT AS minutes
FROM $dated_appearances
JOIN spells USING (player_id)
WHERE coalesce(since <= match_date, true) AND coalesce(match_date < until, true)
GROUP BY ALL
