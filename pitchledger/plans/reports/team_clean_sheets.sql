-- Matches without a goal conceded for each team name, most first.
-- A team that plays itself is one side, which keeps a clean sheet if either score is 0.
WITH sides AS (
    SELECT stack(
        2,
        home_team_id,
        away_team_score = 0 OR (home_team_id = away_team_id AND home_team_score = 0),
        nullif(away_team_id, home_team_id),
        home_team_score = 0
    ) AS (team_id, kept_clean)
    FROM cleaned_matches
),
per_team AS (
    SELECT team_id, count_if(kept_clean) AS clean_sheets FROM sides GROUP BY team_id
)
SELECT team_name, sum(clean_sheets) AS clean_sheets
FROM per_team
JOIN cleaned_teams USING (team_id)
GROUP BY team_name
ORDER BY clean_sheets DESC, team_name
