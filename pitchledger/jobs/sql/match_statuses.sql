SELECT match_id, match_date,
    CASE WHEN (home_team_score = away_team_score) IS NULL THEN 'Open' ELSE 'Played' END AS status
FROM league_matches
