SELECT iso3, country, year, month, country_id, month_id, views_main_mean, views_main_dich, views_main_mean_ln
FROM forecast_rows
WHERE has_code
