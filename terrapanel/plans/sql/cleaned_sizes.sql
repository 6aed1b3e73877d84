SELECT source, count(*) AS row_count, count(*) - count(DISTINCT (iso3, country, year, month)) AS duplicate_key_rows
FROM cleaned_rows
GROUP BY source
