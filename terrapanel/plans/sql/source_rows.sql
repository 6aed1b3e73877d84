SELECT * FROM flat_rows
UNION ALL
SELECT workbook, raw_code, has_code, iso3, country, year, month, stored_values
FROM conflict_rows
WHERE workbook IN ('civilian_targeting', 'demonstration_events', 'political_violence')
