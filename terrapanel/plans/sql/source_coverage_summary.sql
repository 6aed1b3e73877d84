SELECT source, count(*) AS row_count,
       (SELECT count(*) FROM cleaned_columns AS own WHERE own.source = cleaned.source)::INT AS column_count,
       count(DISTINCT iso3) AS countries, count(*) FILTER (year IS NULL OR month IS NULL) AS undated_rows,
       count(DISTINCT make_date(year, month, 1)) AS months,
       min(make_date(year, month, 1)) AS first_month, max(make_date(year, month, 1)) AS last_month
FROM cleaned_rows AS cleaned
GROUP BY source
