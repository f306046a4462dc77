CASE WHEN $1 NOT IN $missing_tokens THEN $1 END
