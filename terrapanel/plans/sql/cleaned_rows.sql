-- Every row of every cleaned table, with the columns after the key as a map from name to number.
SELECT workbook AS source, iso3, country, year, month,
       if(workbook = 'demonstration_events', MAP {'events': events}, MAP {'events': events, 'fatalities': fatalities})
           ::MAP(VARCHAR, DOUBLE) AS fields
FROM clean_conflict_events
WHERE workbook IN (SELECT source FROM source_prefixes)
UNION ALL
SELECT 'epidemic_daily', iso3, country, year, month, struct_pack(*COLUMNS('^covid_'))::MAP(VARCHAR, DOUBLE)
FROM clean_epidemic_daily
UNION ALL
SELECT 'disaster_alerts', iso3, country, year, month, struct_pack(*COLUMNS('^gdacs_'))::MAP(VARCHAR, DOUBLE)
FROM clean_disaster_alerts
UNION ALL
SELECT 'conflict_forecasts', iso3, country, year, month, struct_pack(*COLUMNS('^views_|_id$'))::MAP(VARCHAR, DOUBLE)
FROM clean_conflict_forecasts
UNION ALL
SELECT 'risk_index', iso3, country, year, month, struct_pack(*COLUMNS('^wri_|^annual_'))::MAP(VARCHAR, DOUBLE)
FROM clean_risk_index
UNION ALL
SELECT 'risk_indicators', iso3, country, year, month,
       map(list(feature) || ['annual_carried_monthly'], list(value) || [1])
FROM clean_risk_indicators
GROUP BY iso3, country, year, month
UNION ALL
SELECT 'health_statistics', iso3, country, year, month,
       map(list(indicator) || ['annual_carried_monthly'], list(value) || [1])
FROM clean_health_statistics
GROUP BY iso3, country, year, month
