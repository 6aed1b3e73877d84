WITH spans AS (
    SELECT file_id, min(read_year(year_text)) AS minimum_year, max(read_year(year_text)) AS maximum_year,
           min(read_date(date_text)) AS minimum_date, max(read_date(date_text)) AS maximum_date,
           count(*) - count(DISTINCT (country_text, year_text, month_text)) AS repeats
    FROM role_texts
    GROUP BY file_id
)
SELECT file_id, file_name,
       if(regexp_matches(dataset, '_(meta|manifest)$'), 'metadata', 'feature_candidate') AS dataset_role,
       strlen(content) AS file_bytes, read_status, row_count, column_count,
       headers[country_at] AS country_column, headers[year_at] AS year_column, headers[month_at] AS month_column,
       headers[date_at] AS date_column, minimum_year, maximum_year, minimum_date, maximum_date,
       if(country_at + year_at + month_at IS NULL, NULL, coalesce(repeats, 0)) AS duplicate_key_rows,
       duplicate_key_rows = 0 AS key_unique
FROM landed_status
LEFT JOIN role_positions USING (file_id)
LEFT JOIN spans USING (file_id)
