SELECT over300mins, under300mins,
    $rounded(100 * over300mins, everyone, 100) AS over300minspercentage,
    $rounded(100 * under300mins, everyone, 100) AS under300minspercentage
FROM (
    SELECT count(*) AS everyone, count(*) FILTER (TotalMinutesPlayed > 300) AS over300mins,
        everyone - over300mins AS under300mins
    FROM players
    LEFT JOIN $player_totals USING (player_id)
)
