SELECT referee, count(*) FILTER (home_team_score > away_team_score) AS home_wins,
    count(*) FILTER (home_team_score = away_team_score) AS draws,
    count(*) FILTER (home_team_score < away_team_score) AS away_wins
FROM league_matches
GROUP BY referee
