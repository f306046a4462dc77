SELECT player_id, EstimatedMatchesPlayed AS playing_time FROM $player_totals
