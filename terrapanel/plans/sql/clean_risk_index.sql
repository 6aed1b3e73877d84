SELECT iso3, country, year, unnest(range(1, 13))::INT AS month, COLUMNS('^wri_'), true AS annual_carried_monthly
FROM index_rows
WHERE has_code
