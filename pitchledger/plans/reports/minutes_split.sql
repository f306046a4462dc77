-- How many players, and what share, are above the minutes threshold or not.
-- Players without stats are not. Shares are divided as decimals, so that halves round exactly.
WITH regulars AS (
    SELECT player_id, true AS is_regular
    FROM cleaned_player_stats
    GROUP BY player_id
    HAVING sum(mins_played) > :minutes
),
headcount AS (
    SELECT count(is_regular) AS above, count(*) AS everyone
    FROM cleaned_players
    LEFT JOIN regulars USING (player_id)
)
SELECT
    above AS over300mins,
    everyone - above AS under300mins,
    double(round(try_divide(100BD * above, everyone), 2)) AS over300minspercentage,
    double(round(try_divide(100BD * (everyone - above), everyone), 2)) AS under300minspercentage
FROM headcount
