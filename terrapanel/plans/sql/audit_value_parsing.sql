WITH readings AS (
    SELECT 'epidemic_daily' AS table_name, name AS column_name, value, read_number(value) IS NOT NULL AS readable
    FROM epidemic_daily
    UNPIVOT INCLUDE NULLS (value FOR name IN (new_cases, cumulative_cases, new_deaths, cumulative_deaths))
    UNION ALL
    SELECT 'epidemic_daily', 'date_reported', date_reported, read_date(date_reported) IS NOT NULL FROM epidemic_daily
    UNION ALL
    SELECT 'disaster_alerts', name, value, read_date(value) IS NOT NULL
    FROM disaster_alerts UNPIVOT INCLUDE NULLS (value FOR name IN (from_date, to_date))
    UNION ALL
    SELECT 'health_statistics', 'numericvalue', numericvalue, read_number(numericvalue) IS NOT NULL
    FROM health_statistics
    UNION ALL
    SELECT 'health_statistics', 'year', year, read_year(year) IS NOT NULL FROM health_statistics
    UNION ALL
    SELECT 'conflict_events', 'month', month, read_month(month) IS NOT NULL FROM conflict_events
),
lost AS (
    SELECT table_name, column_name, value AS top_unparsed
    FROM readings
    WHERE NOT readable AND present(value) IS NOT NULL
    GROUP BY table_name, column_name, value
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(value) - count(present(value)) AS token_rows, count(*) FILTER (readable) AS parsed_rows,
       count(present(value)) FILTER (NOT readable) AS unparsed_rows, top_unparsed
FROM readings
LEFT JOIN lost USING (table_name, column_name)
GROUP BY table_name, column_name, top_unparsed
