-- Each played match from the side of each known team in it.
SELECT team_id, country, match_id, match_date,
    CASE WHEN team_id = home_team_id THEN home_team_score ELSE away_team_score END AS own,
    CASE WHEN team_id = home_team_id THEN away_team_score ELSE home_team_score END AS other
FROM league_matches
JOIN teams ON team_id IN (home_team_id, away_team_id)
WHERE match_date IS NOT NULL AND home_team_score IS NOT NULL AND away_team_score IS NOT NULL
    AND home_team_id IS DISTINCT FROM away_team_id
