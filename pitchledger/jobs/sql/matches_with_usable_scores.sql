SELECT * EXCLUDE (is_usable) REPLACE (
    CASE WHEN is_usable THEN home_team_score END AS home_team_score,
    CASE WHEN is_usable THEN away_team_score END AS away_team_score
)
FROM (SELECT *, home_team_score >= 0 AND away_team_score >= 0 AS is_usable FROM league_matches)
