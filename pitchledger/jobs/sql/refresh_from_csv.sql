WITH csv_teams AS (
    SELECT folder, line_id, $as_id(f['TeamID']) AS team_id, $as_text(f['TeamName']) AS team_name,
        $as_text(f['Country']) AS country
    FROM $csv_records(teams.csv)
),
csv_transfers AS (
    SELECT folder, line_id, $as_id(f['TransferID']) AS trans_id, $as_id(f['PlayerID']) AS player_id,
        $as_id(f['ToTeamID']) AS to_team_id, $as_date(f['TransferDate']) AS trans_date
    FROM $csv_records(transfers.csv)
),
final_players AS $loaded(players, $csv_players, player_id),
final_stats AS $loaded(player_stats, $csv_stats, stat_id),
final_transfers AS $loaded(transfer_history, csv_transfers, trans_id),
final_teams AS $loaded(teams, csv_teams, team_id)
SELECT * FROM $summary(final_players, final_stats, final_transfers, final_teams)
