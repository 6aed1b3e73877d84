list_filter([read_number($1)], lambda whole: whole BETWEEN 1 AND 9999 AND whole = floor(whole))[1]::INT
