SELECT coalesce(sum(COLUMNS(* EXCLUDE (referee))), 0)::BIGINT FROM $results_by_referee
