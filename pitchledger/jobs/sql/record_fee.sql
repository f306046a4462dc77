SELECT max(trans_fee) AS record_fee FROM $known_transfers
