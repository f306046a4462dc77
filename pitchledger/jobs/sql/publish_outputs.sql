WITH stats AS $repaired($known_stats), deals AS $known_transfers,
new_teams AS $refreshed_teams, new_players AS $refreshed_players, new_matches AS $upsert_matches,
new_stats AS $sync_cleaned_stats, new_deals AS $sync_cleaned_transfers
SELECT * FROM $edition(1, teams, players, league_matches, stats, deals)
UNION ALL $edition(2, new_teams, new_players, new_matches, new_stats, new_deals)
