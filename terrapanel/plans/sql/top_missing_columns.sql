SELECT (row_number() OVER (ORDER BY missing_rate DESC, missing_rows DESC, source, column_name))::INT AS position, *
FROM missingness_report
QUALIFY position <= 25
