SELECT iso3, country, year, month, count(DISTINCT workbook)::INT AS source_dataset_count,
       string_agg(DISTINCT workbook, '|' ORDER BY workbook) AS source_datasets,
       count(DISTINCT admin2_pcode) AS district_count, count(*) AS row_count,
       count(*) FILTER (hrp_status_of(sheet_name) = 'hrp') AS hrp_rows
FROM conflict_rows
WHERE has_code
GROUP BY ALL
