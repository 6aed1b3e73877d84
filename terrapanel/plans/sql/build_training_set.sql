-- Cleans each country's rows anew for every target, from those that had arrived by then.
WITH dated AS (
    SELECT *, year * 12 + month AS month_index
    FROM raw_measurements
    WHERE retrieved_at_utc IS NOT NULL AND month_index IS NOT NULL
),
targets AS (
    SELECT iso3, country, year, month, month_index, coalesce(sum(value), 0) AS target
    FROM dated WHERE feature = 'political_violence_fatalities' GROUP BY ALL
),
known AS (
    SELECT targets.*, feature, kind, targets.month_index - dated.month_index AS age,
           coalesce(sum(value), 0) AS total, max(value) AS highest, avg(value) AS mean
    FROM targets
    LEFT JOIN dated ON dated.iso3 = targets.iso3 AND dated.country IS NOT DISTINCT FROM targets.country
        AND dated.month_index < targets.month_index AND retrieved_at_utc < make_date(targets.year, targets.month, 1)
        AND (kind = 'sum' OR value IS NOT NULL)
    GROUP BY ALL
),
latest AS (
    SELECT iso3, country, year, month, target, feature, min(age) AS age,
           arg_min(CASE kind WHEN 'sum' THEN total WHEN 'max' THEN highest ELSE mean END, age) AS value
    FROM known GROUP BY ALL
)
SELECT * EXCLUDE (oldest_age), oldest_age
FROM (SELECT * EXCLUDE (age), (max(age) OVER (PARTITION BY iso3, country, year, month))::INT AS oldest_age FROM latest)
PIVOT (max(value) FOR feature IN (
    'civilian_targeting_events', 'civilian_targeting_fatalities', 'demonstration_events_events',
    'political_violence_events', 'political_violence_fatalities',
    'gdacs_event_count', 'gdacs_max_severity_value', 'gdacs_mean_severity_value',
    'who_covid_covid_new_cases', 'who_covid_covid_new_deaths',
    'who_covid_covid_cumulative_cases', 'who_covid_covid_cumulative_deaths'
))
