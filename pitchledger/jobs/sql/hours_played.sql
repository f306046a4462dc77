SELECT player_id, floor(TotalMinutesPlayed / 60)::BIGINT AS hours,
    TotalMinutesPlayed - 60 * hours AS minutes
FROM $player_totals
