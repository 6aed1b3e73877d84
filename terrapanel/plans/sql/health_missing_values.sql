SELECT indicator, year, count(*) AS total_rows, count(*) FILTER (NOT has_code) AS rejected_rows,
       count(*) FILTER (has_code AND NOT has_key) AS no_key_rows,
       count(*) FILTER (has_key AND value_text IS NULL) AS missing_value_rows,
       count(value_text) FILTER (has_key AND value IS NULL) AS not_numeric_rows,
       count(value) FILTER (has_key) AS used_rows, (total_rows - used_rows) / total_rows AS unused_rate,
       count(DISTINCT iso3) FILTER (has_key AND value IS NOT NULL) AS countries_with_value
FROM (SELECT *, has_code AND country IS NOT NULL AND year IS NOT NULL AS has_key FROM health_rows)
GROUP BY indicator, year
