SELECT iso3, country, year, unnest(range(1, 13))::INT AS month, indicator,
       indicator || '_' || feature_label(iso3) AS feature_name, avg(value) AS value, true AS annual_carried_monthly
FROM health_rows
WHERE has_code AND country IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
GROUP BY iso3, country, year, indicator
