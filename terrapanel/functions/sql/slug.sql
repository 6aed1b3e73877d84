lower(array_to_string(regexp_extract_all(coalesce($1, ''), '[A-Za-z0-9]+'), '_'))
