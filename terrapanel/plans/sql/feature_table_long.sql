SELECT iso3, country, year, month, assembled_column AS feature, source, avg(value) AS value
FROM (SELECT *, unnest(map_keys(fields)) AS original_column, unnest(map_values(fields)) AS value FROM cleaned_rows)
JOIN feature_column_catalog USING (source, original_column)
WHERE year IS NOT NULL AND month IS NOT NULL AND value IS NOT NULL AND original_column <> 'annual_carried_monthly'
GROUP BY ALL
