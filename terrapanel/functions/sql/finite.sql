CASE WHEN isfinite($1) THEN $1 END
