SELECT 'epidemic_daily' AS source, raw_code, has_code, iso3, country, year, month, stored_values FROM epidemic_rows
UNION ALL SELECT 'disaster_alerts', raw_code, has_code, iso3, country, year, month, stored_values FROM alert_rows
UNION ALL SELECT 'conflict_forecasts', raw_code, has_code, iso3, country, year, month, stored_values FROM forecast_rows
UNION ALL SELECT 'risk_indicators', raw_code, has_code, iso3, country, year, month, stored_values FROM indicator_rows
UNION ALL SELECT 'health_statistics', raw_code, has_code, iso3, country, year, month, stored_values FROM health_rows
UNION ALL SELECT 'risk_index', raw_code, has_code, iso3, country, year, month, stored_values FROM index_rows
