SELECT line_id, delivery_id, statid AS stat_id, playerid AS player_id, matchid AS match_id,
    $as_int(goals) AS goals, $as_int(assists) AS assists, $as_int(yellowcards) AS yellow_cards,
    $as_int(redcards) AS red_cards, $as_int(minutesplayed) AS mins_played
FROM stats_feed
