SELECT line_id, delivery_id, transferid AS trans_id, playerid AS player_id,
    fromteamid AS from_team_id, toteamid AS to_team_id, $as_date(transferdate) AS trans_date,
    $as_money(transferfee) AS trans_fee, $as_int(contractduration) AS contract_duration
FROM transfers_feed
