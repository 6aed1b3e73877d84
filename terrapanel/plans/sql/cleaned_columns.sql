-- Every column of every cleaned table that has rows, with the number of rows that fill it.
SELECT source, column_name, count(value) AS filled_rows
FROM (SELECT source, unnest(map_keys(fields)) AS column_name, unnest(map_values(fields)) AS value FROM cleaned_rows)
GROUP BY ALL
UNION ALL
SELECT source, unnest(['iso3', 'country', 'year', 'month']),
       unnest([count(iso3), count(country), count(year), count(month)])
FROM cleaned_rows
GROUP BY source
