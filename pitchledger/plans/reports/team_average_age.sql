-- Mean age in completed years for each team name, oldest first.
-- Ages come from days as yyyymmdd numbers, which is right for 29 February and in any time zone.
WITH ages AS (
    SELECT
        team_id,
        ((year(date(:as_of)) - year(birthdate)) * 10000L
            + (month(date(:as_of)) - month(birthdate)) * 100
            + (day(date(:as_of)) - day(birthdate))) div 10000 AS age
    FROM cleaned_players
),
squads AS (
    SELECT team_id, sum(age) AS years, count(age) AS players FROM ages GROUP BY team_id
)
SELECT
    team_name,
    double(round(try_divide(CAST(sum(years) AS decimal(19,0)), sum(players)), 1)) AS average_age
FROM squads
JOIN cleaned_teams USING (team_id)
GROUP BY team_name
ORDER BY average_age DESC NULLS FIRST, team_name
