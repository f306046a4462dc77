SELECT * FROM $player_stats_errors WHERE reason LIKE 'ForeignKeyViolation%'
