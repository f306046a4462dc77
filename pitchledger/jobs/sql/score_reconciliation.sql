SELECT match_id, home_team_score::BIGINT + away_team_score AS score_total,
    count(stat_id) AS stat_rows, coalesce(sum(goals), 0)::BIGINT AS stat_goals,
    stat_goals - score_total AS difference
FROM league_matches
LEFT JOIN $known_stats USING (match_id)
GROUP BY 1, 2
HAVING difference <> 0
