SELECT source, raw_code, if(iso3 IS NULL, 'missing', 'white_space') AS reason, country, year, month
FROM source_rows
WHERE NOT has_code
