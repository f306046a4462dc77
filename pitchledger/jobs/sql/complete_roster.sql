SELECT player_id, (totals.player_id IS NOT NULL)::INTEGER AS has_stats, summary.TotalGoals,
    summary.TotalAssists, coalesce(TotalMinutesPlayed, 0) AS TotalMinutesPlayed,
    summary.AverageMinutesPlayed, AgeBetween25And30
FROM $player_summary AS summary
LEFT JOIN $player_totals AS totals USING (player_id)
