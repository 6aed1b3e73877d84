SELECT source, column_name, row_count AS total_rows, row_count - filled_rows AS missing_rows,
       (row_count - filled_rows) / row_count AS missing_rate
FROM cleaned_columns
JOIN cleaned_sizes USING (source)
