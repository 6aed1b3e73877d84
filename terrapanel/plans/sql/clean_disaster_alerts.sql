SELECT iso3, country, year, month, count(id) AS gdacs_event_count,
       max(severity_value) AS gdacs_max_severity_value, avg(severity_value) AS gdacs_mean_severity_value
FROM alert_rows
WHERE has_code
GROUP BY ALL
