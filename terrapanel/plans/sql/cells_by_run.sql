-- The cells that each download run gives on its own.
-- Each feature is one aggregate of one header's numbers, taken straight from the records without typed tables.
WITH numbers AS (SELECT *, read_number(text) AS number FROM routed_fields_by_run),
records AS (
    SELECT snapshot_date, source, iso3, country, year, month, map(list(column_name), list(number)) AS numbers,
           max(text) FILTER (column_name = if(source = 'risk_indicators', 'indicatorid', 'indicatorcode')) AS label
    FROM numbers
    WHERE NOT is_blank(iso3) AND year IS NOT NULL
    GROUP BY snapshot_date, source, file_id, record_number, iso3, country, year, month
),
measures(only_in, source, header, kind, name) AS (
    SELECT NULL::DATE, * FROM (VALUES
        ('civilian_targeting', 'events', 'whole sum', 'events'),
        ('civilian_targeting', 'fatalities', 'whole sum', 'fatalities'),
        ('demonstration_events', 'events', 'whole sum', 'events'),
        ('political_violence', 'events', 'whole sum', 'events'),
        ('political_violence', 'fatalities', 'whole sum', 'fatalities'),
        ('epidemic_daily', 'new_cases', 'sum', 'covid_new_cases'),
        ('epidemic_daily', 'new_deaths', 'sum', 'covid_new_deaths'),
        ('epidemic_daily', 'cumulative_cases', 'max', 'covid_cumulative_cases'),
        ('epidemic_daily', 'cumulative_deaths', 'max', 'covid_cumulative_deaths'),
        ('disaster_alerts', 'id', 'whole count', 'gdacs_event_count'),
        ('disaster_alerts', 'severity_value', 'max', 'gdacs_max_severity_value'),
        ('disaster_alerts', 'severity_value', 'mean', 'gdacs_mean_severity_value'),
        ('conflict_forecasts', 'main_mean', 'mean', 'views_main_mean'),
        ('conflict_forecasts', 'main_dich', 'mean', 'views_main_dich'),
        ('conflict_forecasts', 'main_mean_ln', 'mean', 'views_main_mean_ln'),
        ('risk_indicators', 'indicatorscore', 'indicator', 'inform_'),
        ('health_statistics', 'numericvalue', 'indicator', 'whs_')
    )
    UNION ALL
    SELECT snapshot_date, source, column_name, 'score', 'wri_' || column_name
    FROM numbers
    WHERE source = 'risk_index' AND column_name NOT IN (
        'country', 'countryname', 'wri_country', 'name', 'location', 'iso3', 'iso3_code', 'isoab', 'locationcode',
        'country_code', 'iso', 'year', 'gnayear', 'month', 'date_reported', 'from_date', 'to_date', 'risk_class'
    )
    GROUP BY ALL
    HAVING count(number) = count(text) OR regexp_full_match(column_name, '[wevsca]|[es]_0[12]|[ca]_01')
),
observations AS (
    SELECT snapshot_date, source, iso3, country, year, kind,
           unnest(if(kind IN ('indicator', 'score'), range(1, 13), [month]))::INT AS month,
           if(kind = 'indicator', name || feature_label(label), name) AS name,
           if(kind LIKE 'whole%' AND numbers[header] % 1 <> 0, NULL, numbers[header]) AS number
    FROM records
    JOIN measures USING (source)
    WHERE (kind <> 'indicator' OR country IS NOT NULL) AND (only_in IS NULL OR only_in = snapshot_date)
),
cells AS (
    SELECT snapshot_date, iso3, country, year, month, name, source,
           CASE WHEN kind LIKE '%sum' THEN coalesce(sum(number), 0) WHEN kind = 'whole count' THEN count(number)
                WHEN kind = 'max' THEN max(number) ELSE avg(number) END AS value
    FROM observations
    GROUP BY snapshot_date, iso3, country, year, month, name, source, kind
)
SELECT snapshot_date, iso3, country, year, month,
       if(starts_with(name, prefix || '_'), name, prefix || '_' || name) AS feature, source, value
FROM cells
JOIN source_prefixes USING (source)
WHERE month IS NOT NULL AND value IS NOT NULL
