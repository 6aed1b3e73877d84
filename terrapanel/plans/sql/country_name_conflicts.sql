SELECT iso3, year, month, count(DISTINCT [country])::INT AS spellings,
       string_agg(DISTINCT country, '|' ORDER BY country) AS country_names, bool_or(country IS NULL) AS has_null_name,
       count(DISTINCT source)::INT AS sources
FROM cleaned_rows
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY iso3, year, month
HAVING spellings > 1
