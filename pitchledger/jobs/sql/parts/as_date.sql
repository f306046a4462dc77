CASE WHEN regexp_full_match($1, ' *(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}) *')
    AND NOT contains($1, '0000')
THEN try_strptime(trim($1, ' '), ['%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y'])::DATE END
