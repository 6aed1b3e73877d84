WITH raw AS (
    SELECT 'conflict_events' AS table_name, to_json(conflict_events) AS fields FROM conflict_events
    UNION ALL SELECT 'epidemic_daily', to_json(epidemic_daily) FROM epidemic_daily
    UNION ALL SELECT 'disaster_alerts', to_json(disaster_alerts) FROM disaster_alerts
    UNION ALL SELECT 'conflict_forecasts', to_json(conflict_forecasts) FROM conflict_forecasts
    UNION ALL SELECT 'risk_indicators', to_json(risk_indicators) FROM risk_indicators
    UNION ALL SELECT 'health_statistics', to_json(health_statistics) FROM health_statistics
    UNION ALL SELECT 'risk_index', to_json(risk_index) FROM risk_index
),
cells AS (
    SELECT table_name, unnest(json_keys(fields)) AS column_name,
           generate_subscripts(json_keys(fields), 1)::INT AS position,
           unnest(json_type(fields, '$.*')) = 'VARCHAR' AS is_text, unnest(fields ->> '$.*') AS stored
    FROM raw
),
typed AS (
    SELECT *, if(is_text, present(stored), NULL) AS text, if(is_text, NULL, read_number(stored)) AS number FROM cells
)
SELECT table_name, column_name, position, count(*) AS row_count,
       count(*) - count(text) - count(number) AS missing_count,
       round_even(1000000 * missing_count / row_count, 0) / 10000 AS missing_percent,
       min(number) AS min_value, max(number) AS max_value,
       (max(length(text)) FILTER (column_name <> 'retrieved_at_utc'))::INT AS max_length
FROM typed
GROUP BY table_name, column_name, position
