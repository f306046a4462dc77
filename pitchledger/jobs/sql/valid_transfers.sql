SELECT * FROM $known_transfers
