SELECT file_id, snapshot_date, dataset, sheet_name, list(header ORDER BY position) AS headers,
       arg_min(position, list_position(['country', 'countryname', 'wri_country', 'name', 'location'], header_slug))
           AS country_at,
       arg_min(position, list_position(
           ['iso3', 'iso3_code', 'isoab', 'locationcode', 'country_code', 'iso'], header_slug)) AS iso3_at,
       arg_min(position, list_position(['year', 'gnayear'], header_slug)) AS year_at,
       arg_min(position, list_position(['month'], header_slug)) AS month_at,
       arg_min(position, list_position(['date_reported', 'from_date', 'to_date'], header_slug)) AS date_at
FROM conversion_verdicts
JOIN landed_headers USING (file_id)
WHERE status = 'normalized'
GROUP BY ALL
