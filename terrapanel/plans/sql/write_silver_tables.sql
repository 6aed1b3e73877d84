WITH files AS (
    SELECT file_id, file_name, sheet_name, dataset || '__country_month_year' AS silver_name
    FROM conversion_verdicts
    WHERE status = 'normalized' AND snapshot_date = (SELECT max(snapshot_date) FROM landed_files)
),
layouts AS (
    SELECT silver_name, column_name,
           (row_number() OVER (PARTITION BY silver_name ORDER BY min((file_id, position))))::INT AS place
    FROM files
    JOIN silver_column_layout USING (file_id)
    GROUP BY silver_name, column_name
),
texts AS (
    SELECT silver_name, place, column_name, record_number,
           CASE column_name
               WHEN 'source_dataset' THEN source_dataset WHEN 'source_file' THEN file_name
               WHEN 'source_sheet_name' THEN sheet_name WHEN 'hrp_status' THEN hrp_status
               WHEN 'country' THEN country WHEN 'iso3' THEN iso3 WHEN 'year' THEN year::VARCHAR
               WHEN 'month' THEN month::VARCHAR WHEN 'month_name' THEN month_name
               WHEN 'country_month' THEN country_month::VARCHAR ELSE fields[landed_headers.position]
           END AS text
    FROM layouts
    JOIN files USING (silver_name)
    LEFT JOIN standardize_landed_rows USING (file_id)
    LEFT JOIN landed_records USING (file_id, record_number)
    LEFT JOIN landed_headers ON landed_headers.file_id = files.file_id AND header_slug = column_name
)
SELECT silver_name, place AS position, column_name, count(record_number) AS row_count, count(value) AS filled_rows,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, if(record_number IS NULL, NULL, present(text)) AS value FROM texts)
GROUP BY silver_name, place, column_name
