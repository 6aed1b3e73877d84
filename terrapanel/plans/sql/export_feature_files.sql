-- All columns but file_count and byte_count, which depend on the file format.
SELECT source, count(*) AS row_count, count(DISTINCT feature)::INT AS feature_count,
       count(DISTINCT iso3) AS country_count,
       min(make_date(year, month, 1)) AS first_month, max(make_date(year, month, 1)) AS last_month
FROM feature_table_long
GROUP BY source
