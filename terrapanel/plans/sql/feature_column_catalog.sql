SELECT if(starts_with(column_name, prefix || '_'), column_name, prefix || '_' || column_name) AS assembled_column,
       source, column_name AS original_column, filled_rows
FROM cleaned_columns
JOIN source_prefixes USING (source)
WHERE column_name NOT IN ('iso3', 'country', 'year', 'month', 'country_id', 'month_id')
