TRY_CAST(regexp_extract($1, '^ *(-?[0-9]+)(\.0+)? *$', 1) AS BIGINT)
