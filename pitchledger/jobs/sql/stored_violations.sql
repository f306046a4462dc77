SELECT stat_id AS row_id, 'Player Stats' AS table_name, reason FROM $player_stats_errors
UNION ALL SELECT trans_id, 'Player Transfers', reason FROM $quarantine_orphan_transfers
UNION ALL SELECT team_id, 'Teams', reason FROM $oversized_teams
