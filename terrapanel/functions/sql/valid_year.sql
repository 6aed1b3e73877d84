CASE WHEN $1 BETWEEN 1 AND 9999 THEN $1 END
