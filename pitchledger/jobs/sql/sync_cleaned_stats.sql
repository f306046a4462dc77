SELECT * FROM $repaired($refreshed_stats)
