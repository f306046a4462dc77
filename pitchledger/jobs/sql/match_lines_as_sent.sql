SELECT line_id, delivery_id, matchid AS match_id, "date" AS match_date, hometeamid AS home_team_id,
    awayteamid AS away_team_id, hometeamscore AS home_team_score, awayteamscore AS away_team_score,
    stadium, referee
FROM matches_feed
