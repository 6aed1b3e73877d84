SELECT DISTINCT source, iso3, make_date(year, month, 1) AS month_start
FROM cleaned_rows
WHERE year IS NOT NULL AND month IS NOT NULL
