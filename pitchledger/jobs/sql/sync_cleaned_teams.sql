SELECT *,
    CASE WHEN team_id IN (SELECT team_id FROM $refreshed_players GROUP BY 1 HAVING count(*) > 11)
        THEN 'Team has more than 11 players' END AS reason
FROM $refreshed_teams
