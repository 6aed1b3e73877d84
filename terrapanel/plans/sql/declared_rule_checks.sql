SELECT *, violations = 0 AS passed
FROM (
    SELECT source, 'one_row_per_iso3_month' AS check_name,
           count(iso3) - count(DISTINCT (iso3, year, month)) FILTER (iso3 IS NOT NULL) AS violations
    FROM source_prefixes
    LEFT JOIN cleaned_rows USING (source)
    GROUP BY source
    UNION ALL
    SELECT workbook, 'nonnegative', count(*) FILTER (events < 0 OR fatalities < 0)
    FROM (SELECT unnest(['civilian_targeting', 'demonstration_events', 'political_violence']) AS workbook)
    LEFT JOIN clean_conflict_events USING (workbook)
    GROUP BY workbook
    UNION ALL
    SELECT 'disaster_alerts', 'positive_count', count(*) FROM clean_disaster_alerts WHERE gdacs_event_count = 0
    UNION ALL
    SELECT 'epidemic_daily', 'cumulative_monotone', count(*) FROM cumulative_decreases
    UNION ALL
    SELECT source, 'distinct_labels', count(clean_label)
    FROM (SELECT unnest(['risk_indicators', 'health_statistics']) AS source)
    LEFT JOIN indicator_label_collisions USING (source)
    GROUP BY source
    UNION ALL
    SELECT 'health_statistics', 'numeric_values', count(value_text) - count(value) FROM health_rows
)
