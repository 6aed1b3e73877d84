WITH kinds AS (
    SELECT file_id, position,
           CASE WHEN regexp_full_match(trimmed(text), '[+-]?[0-9]+') THEN 'integer'
                WHEN read_number(text) IS NOT NULL THEN 'decimal'
                WHEN read_date(text) IS NOT NULL THEN 'date'
                WHEN lower(trimmed(text)) IN ('true', 'false') THEN 'boolean'
                ELSE 'text' END AS kind
    FROM landed_fields
    WHERE record_number > 0 AND present(text) IS NOT NULL
)
SELECT file_id, position, file_name, trimmed(header) AS column_name,
       coalesce(string_agg(DISTINCT kind, '|' ORDER BY kind), '') AS observed_dtypes,
       row_count - count(kind) AS missing_count,
       round_even(1000000 * missing_count / nullif(row_count, 0), 0) / 10000 AS missing_percent
FROM landed_headers
JOIN landed_status USING (file_id)
LEFT JOIN kinds USING (file_id, position)
GROUP BY file_id, position, file_name, header, row_count
