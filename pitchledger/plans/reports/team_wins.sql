-- Home and away wins of each team that has a match, most home wins first.
-- A match is stacked into its two sides, which avoids a nested-loop join on "home OR away".
WITH sides AS (
    SELECT stack(
        2,
        home_team_id, home_team_score > away_team_score, false,
        away_team_id, false, away_team_score > home_team_score
    ) AS (team_id, won_at_home, won_away)
    FROM cleaned_matches
),
wins AS (
    SELECT team_id, count_if(won_at_home) AS totalhomewins, count_if(won_away) AS totalawaywins
    FROM sides
    GROUP BY team_id
)
SELECT team_name, totalhomewins, totalawaywins
FROM wins
JOIN cleaned_teams USING (team_id)
ORDER BY totalhomewins DESC, totalawaywins DESC, team_id
