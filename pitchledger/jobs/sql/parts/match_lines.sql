SELECT line_id, delivery_id, matchid AS match_id, $as_date("date") AS match_date,
    hometeamid AS home_team_id, awayteamid AS away_team_id,
    $as_int(hometeamscore) AS home_team_score, $as_int(awayteamscore) AS away_team_score,
    $as_text(stadium) AS stadium, $as_text(referee) AS referee
FROM matches_feed
