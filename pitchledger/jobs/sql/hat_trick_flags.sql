SELECT player_id, Scored3PlusGoalsInMatch AS has_hat_trick FROM $player_totals
