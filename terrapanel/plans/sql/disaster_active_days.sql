WITH days AS (
    SELECT DISTINCT iso3, id, unnest(generate_series(first_day, greatest(first_day, stated_end), INTERVAL 1 DAY)) AS day
    FROM alert_rows
    WHERE has_code AND first_day IS NOT NULL
)
SELECT iso3, year(day)::INT AS year, month(day)::INT AS month, count(DISTINCT day)::INT AS active_days,
       count(DISTINCT id) AS active_alerts, max(alerts) AS peak_alerts
FROM (SELECT *, count(id) OVER (PARTITION BY iso3, day) AS alerts FROM days)
GROUP BY ALL
