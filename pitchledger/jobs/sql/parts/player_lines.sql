SELECT line_id, delivery_id, playerid AS player_id, teamid AS team_id,
    $as_text(name) AS player_name, $as_text("position") AS "position",
    $as_date(dateofbirth) AS birthdate, $as_text(nationality) AS nationality,
    $as_date(contractuntil) AS contract_until, $as_money(marketvalue) AS market_value
FROM players_feed
