WITH nothing AS (FROM player_stats LIMIT 0), counted AS $latest(nothing, $stat_lines, stat_id)
SELECT player_id, stat_rows, TotalGoals, TotalAssists, TotalMinutesPlayed, Scored3PlusGoalsInMatch
FROM $totals(counted)
JOIN (SELECT player_id, count(*) AS stat_rows FROM counted GROUP BY 1) USING (player_id)
