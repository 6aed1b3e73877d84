-- Every value of every accepted raw row, with the feature it goes into and how that feature aggregates.
WITH conflict AS (SELECT * FROM conflict_rows WHERE workbook IN (SELECT source FROM source_prefixes))
SELECT workbook AS source, iso3, country, year, month, retrieved_at_utc,
       workbook || '_' || name AS feature, 'sum' AS kind, value::DOUBLE AS value
FROM conflict UNPIVOT INCLUDE NULLS (value FOR name IN (events, fatalities))
WHERE has_code AND (workbook, name) <> ('demonstration_events', 'fatalities')
UNION ALL
SELECT 'epidemic_daily', iso3, country, year, month, retrieved_at_utc,
       'who_covid_covid_' || name, if(name LIKE 'new%', 'sum', 'max'), value
FROM epidemic_rows
UNPIVOT INCLUDE NULLS (value FOR name IN (new_cases, new_deaths, cumulative_cases, cumulative_deaths))
WHERE has_code
UNION ALL
SELECT 'disaster_alerts', iso3, country, year, month, retrieved_at_utc,
       unnest(['gdacs_event_count', 'gdacs_max_severity_value', 'gdacs_mean_severity_value']),
       unnest(['sum', 'max', 'mean']), unnest([(id IS NOT NULL)::DOUBLE, severity_value, severity_value])
FROM alert_rows
WHERE has_code
UNION ALL
SELECT 'conflict_forecasts', iso3, country, year, month, NULL, 'views_conflict_forecasts_' || name, 'mean', value
FROM (UNPIVOT (FROM forecast_rows) ON COLUMNS('^views_'))
WHERE has_code
UNION ALL
SELECT 'risk_indicators', iso3, country, year, unnest(range(1, 13))::INT, NULL,
       regexp_replace(feature, '^(inform_risk_)?', 'inform_risk_'), 'mean', value
FROM indicator_rows
WHERE has_code
UNION ALL
SELECT 'health_statistics', iso3, country, year, unnest(range(1, 13))::INT, NULL, 'whs2026_' || indicator, 'mean', value
FROM health_rows
WHERE has_code
UNION ALL
SELECT 'risk_index', iso3, country, year, unnest(range(1, 13))::INT, NULL, 'worldriskindex_' || name, 'mean', value
FROM (UNPIVOT (FROM index_rows) ON COLUMNS('^wri_'))
WHERE has_code
