-- All columns but output_bytes, which depends on the file format.
WITH inputs AS (
    SELECT source, count(*) AS input_rows, count(*) FILTER (NOT has_code) AS rejected_rows FROM source_rows GROUP BY ALL
)
SELECT source_name, output_name,
       CASE WHEN source_role = 'metadata' THEN 'metadata_skipped'
            WHEN prefix IS NULL THEN 'missing_handler'
            WHEN input_rows IS NULL THEN 'missing_source'
            ELSE 'ok' END AS status,
       input_rows, if(status = 'ok', coalesce(sizes.row_count, 0), NULL) AS output_rows, rejected_rows,
       if(status = 'ok', coalesce(sizes.duplicate_key_rows, 0), NULL) AS duplicate_key_rows,
       if(status = 'ok', coalesce(sizes.duplicate_key_rows, 0) = 0, NULL) AS key_unique,
       coalesce(max(sizes.duplicate_key_rows) OVER (), 0) = 0 AS gate_passed
FROM cleaning_rules
LEFT JOIN source_prefixes AS known ON known.source = source_name
LEFT JOIN inputs ON inputs.source = source_name AND source_role <> 'metadata'
LEFT JOIN cleaned_sizes AS sizes ON sizes.source = inputs.source
