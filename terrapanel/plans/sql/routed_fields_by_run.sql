-- Every field of every record that reaches cleaning in its download run, with the record's standardized key.
SELECT snapshot_date, source_name AS source, file_id, record_number, iso3, country, year, month,
       header_slug AS column_name, fields[position] AS text
FROM standardize_landed_rows
JOIN fates_by_run USING (file_id)
JOIN landed_records USING (file_id, record_number)
JOIN landed_headers USING (file_id)
WHERE fate = 'routed'
