SELECT player_id, PlayedOver300Min AS is_regular FROM $player_totals
