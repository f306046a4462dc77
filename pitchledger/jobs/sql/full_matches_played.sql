SELECT player_id, floor(TotalMinutesPlayed / 90)::BIGINT AS full_matches FROM $player_totals
