-- All columns but error, which is free text.
SELECT snapshot_date, file_name AS source_file, sheet_name,
       if(sheet_name IS NULL, dataset, dataset || '__' || slug(sheet_name)) AS raw_name,
       if(status = 'normalized', dataset || '__country_month_year', NULL) AS silver_name, row_count, status
FROM conversion_verdicts
WHERE status <> 'failed'
UNION ALL
SELECT DISTINCT snapshot_date, file_name, NULL, NULL, NULL, NULL, status
FROM conversion_verdicts
WHERE status = 'failed'
