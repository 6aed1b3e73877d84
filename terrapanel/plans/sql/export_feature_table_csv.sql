-- A cleaned row appears once for each combination of the other sources' rows with its key.
WITH keyed AS (SELECT source, fields, json_array(iso3, country, year, month) AS panel_key FROM cleaned_rows),
assembled AS (
    SELECT json_array(iso3, country, year, month) AS panel_key, count(*) AS key_rows
    FROM assemble_feature_table
    GROUP BY ALL
),
entries AS (
    SELECT source, unnest(map_keys(fields)) AS original_column, unnest(map_values(fields)) AS value,
           key_rows // count(*) OVER (PARTITION BY source, panel_key) AS copies
    FROM keyed
    JOIN assembled USING (panel_key)
),
features AS (
    SELECT assembled_column, prefix, original_column, coalesce(sum(copies) FILTER (value IS NOT NULL), 0) AS filled,
           list_position([
               'gdacs_event_count', 'views_main_mean', 'covid_new_cases', 'covid_new_deaths', 'wri_w', 'wri_e', 'wri_v',
               'wri_s', 'wri_c', 'wri_a', 'wri_e_01', 'wri_e_02', 'wri_s_01', 'wri_s_02', 'wri_c_01'
           ], original_column) AS ahead_of_name_order
    FROM entries
    JOIN feature_column_catalog USING (source, original_column)
    JOIN source_prefixes USING (source)
    GROUP BY ALL
)
SELECT unnest([1, 2, 3, 4]) AS position, unnest(['iso3', 'country', 'year', 'month']) AS column_name,
       unnest([count(iso3), count(country), count(year), count(month)]) AS filled_rows, count(*) AS row_count
FROM assemble_feature_table
UNION ALL
SELECT 4 + (row_number() OVER (
           ORDER BY prefix, original_column = 'annual_carried_monthly', ahead_of_name_order, original_column
       ))::INT,
       assembled_column, filled::BIGINT, (SELECT count(*) FROM assemble_feature_table)
FROM features
