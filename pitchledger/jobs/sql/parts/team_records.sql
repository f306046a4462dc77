-- Wins and clean sheets of each known team in the matches $1.
SELECT team_id, team_name,
    count(*) FILTER (is_home AND margin > 0) AS home_wins,
    count(*) FILTER (is_away AND margin < 0) AS away_wins,
    count(*) FILTER (0 IN (if(is_home, away_team_score, NULL), if(is_away, home_team_score, NULL)))
        AS clean_sheets
FROM (
    SELECT *, team_id = home_team_id AS is_home, team_id = away_team_id AS is_away,
        home_team_score::BIGINT - away_team_score AS margin
    FROM $1
    JOIN teams ON team_id IN (home_team_id, away_team_id)
)
GROUP BY ALL
