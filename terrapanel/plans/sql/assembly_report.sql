SELECT source, coalesce(row_count, 0) AS input_rows,
       (SELECT count(*) FROM feature_column_catalog AS own WHERE own.source = sources.source)::INT AS feature_columns,
       coalesce(sizes.duplicate_key_rows, 0) AS duplicate_key_rows,
       coalesce(sizes.duplicate_key_rows, 0) = 0 AS key_unique,
       (SELECT count(*) FROM assemble_feature_table) AS assembled_rows,
       (SELECT 4 + count(*) FROM feature_column_catalog)::INT AS assembled_columns,
       (SELECT count(*) - count(DISTINCT (iso3, country, year, month)) FROM assemble_feature_table)
           AS assembled_duplicate_key_rows,
       (SELECT count(*) = count(DISTINCT (iso3, country, year, month)) FROM assemble_feature_table)
           AS assembled_key_unique,
       coalesce(max(sizes.duplicate_key_rows) OVER (), 0) = 0 AS gate_passed
FROM source_prefixes AS sources
LEFT JOIN cleaned_sizes AS sizes USING (source)
