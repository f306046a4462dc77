SELECT folder, line_id, $as_id(f['PlayerID']) AS player_id, $as_id(f['TeamID']) AS team_id,
    $as_text(f['Name']) AS player_name, $as_text(f['Position']) AS "position",
    $as_date(f['DateOfBirth']) AS birthdate, $as_text(f['Nationality']) AS nationality,
    $as_date(f['ContractUntil']) AS contract_until, $as_money(f['MarketValue']) AS market_value
FROM $csv_records(players.csv)
