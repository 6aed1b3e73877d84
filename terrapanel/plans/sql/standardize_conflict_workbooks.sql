SELECT workbook AS source_dataset, workbook || '.xlsx' AS source_file, sheet_name AS source_sheet_name,
       hrp_status_of(sheet_name) AS hrp_status, country, iso3, year, month, name_of_month(month) AS month_name,
       make_date(year, month, 1) AS country_month, admin1, admin2, admin1_pcode, admin2_pcode, events, fatalities
FROM conflict_rows
