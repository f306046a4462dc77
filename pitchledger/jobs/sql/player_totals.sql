SELECT * EXCLUDE (rest) FROM $totals($known_stats)
