SELECT folder, line_id, $as_id(f['StatID']) AS stat_id, $as_id(f['PlayerID']) AS player_id,
    $as_id(f['MatchID']) AS match_id, $as_int(f['Goals']) AS goals,
    $as_int(f['Assists']) AS assists,
    $as_int(f['YellowCards']) AS yellow_cards, $as_int(f['RedCards']) AS red_cards,
    $as_int(f['MinutesPlayed']) AS mins_played
FROM $csv_records(player_stats.csv)
