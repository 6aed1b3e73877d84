CASE WHEN regexp_matches(present($1), '[A-Za-z0-9]') THEN slug($1) ELSE 'missing' END
