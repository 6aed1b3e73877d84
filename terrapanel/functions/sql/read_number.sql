list_filter(
    [TRY_CAST(regexp_extract(trimmed($1), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)],
    lambda number: isfinite(number)
)[1]
