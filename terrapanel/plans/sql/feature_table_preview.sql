WITH assembled AS (
    SELECT iso3, country, year, month, political_violence_events, gdacs_event_count, count(*) AS row_count,
           json_array(iso3, country, year, month) AS panel_key
    FROM assemble_feature_table
    GROUP BY ALL
),
sources AS (
    SELECT json_array(iso3, country, year, month) AS panel_key, count(DISTINCT source)::INT AS source_count
    FROM cleaned_rows
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY iso3, country, year, month))::INT AS position, iso3, country, year, month,
       row_count, source_count, political_violence_events, gdacs_event_count
FROM assembled
JOIN sources USING (panel_key)
QUALIFY position <= 100
