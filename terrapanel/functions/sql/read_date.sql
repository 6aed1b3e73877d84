list_filter(list_transform([trimmed($1)], lambda bare: CASE
    WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}')
        THEN try_strptime(replace(bare, '/', '-'), ['%m-%d-%Y', '%Y-%m-%d'])
    WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)?')
        THEN TRY_CAST(bare[1:19] AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST(bare[20:22] AS INT) * 60 + TRY_CAST(bare[20] || bare[24:25] AS INT), 0))
    WHEN regexp_full_match(bare, '[A-Za-z]{3}, \d\d [A-Z][a-z][a-z] \d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d GMT')
        THEN try_strptime(bare[6:16], '%d %b %Y')
END::DATE), lambda moment: year(moment) BETWEEN 1 AND 9999)[1]
