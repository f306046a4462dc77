WITH final_players AS $refreshed_players, final_stats AS $refreshed_stats,
final_transfers AS $sync_cleaned_transfers, final_teams AS $refreshed_teams
SELECT * FROM $summary(final_players, final_stats, final_transfers, final_teams)
