SELECT 'top_scorers' AS report, count(*) AS row_count, max(totalgoals)::DOUBLE AS top_value
FROM $top_scorers
UNION ALL SELECT 'top_contributors', count(*), max(totalcontributions) FROM $top_contributors
UNION ALL SELECT 'most_minutes', count(*), max(totalminutes) FROM $most_minutes
UNION ALL SELECT 'minutes_split', count(*), max(over300mins) FROM $minutes_split
UNION ALL SELECT 'team_average_age', count(*), max(average_age) FROM $team_average_age
UNION ALL SELECT 'team_wins', count(*), max(totalhomewins) FROM $team_wins
UNION ALL SELECT 'record_transfers', count(*), max(trans_fee) FROM $record_transfers
UNION ALL SELECT 'team_clean_sheets', count(*), max(clean_sheets) FROM $team_clean_sheets
