SELECT team_id, $longest_run(results, [DL]) AS longest_wins,
    $longest_run(results, L) AS longest_unbeaten,
    $longest_run(sheets, x) AS longest_clean_sheets, right(results, 5) AS recent_form
FROM (
    SELECT team_id,
        string_agg(if(own > other, 'W', if(own = other, 'D', 'L')), ''
            ORDER BY match_date, match_id) AS results,
        string_agg(if(other = 0, 'o', 'x'), '' ORDER BY match_date, match_id) AS sheets
    FROM $team_matches
    GROUP BY team_id
)
