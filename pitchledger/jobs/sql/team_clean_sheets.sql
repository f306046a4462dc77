SELECT team_name, sum(clean_sheets)::BIGINT AS clean_sheets
FROM $team_records(league_matches)
GROUP BY 1
ORDER BY 2 DESC
