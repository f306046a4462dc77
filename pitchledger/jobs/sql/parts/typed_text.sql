-- The typed value, as text, of the field $2 in the column whose lower-case header is $1.
CASE
    WHEN $1 LIKE '%id' THEN $as_id($2)::VARCHAR
    WHEN $1 IN ('dateofbirth', 'contractuntil', 'date', 'transferdate') THEN $as_date($2)::VARCHAR
    WHEN $1 IN ('marketvalue', 'transferfee') THEN $as_money($2)::VARCHAR
    WHEN $1 IN ('foundedyear', 'stadiumcapacity', 'hometeamscore', 'awayteamscore', 'goals',
        'assists', 'yellowcards', 'redcards', 'minutesplayed', 'contractduration')
        THEN $as_int($2)::VARCHAR
    ELSE $as_text($2)
END
