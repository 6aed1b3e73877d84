WITH clashes AS (
    SELECT file_id
    FROM landed_headers
    GROUP BY file_id, header_slug
    HAVING count(*) > 1 OR header_slug IN ('source_dataset', 'source_file', 'source_sheet_name', 'hrp_status')
),
parts AS (
    SELECT *, if(slug(sheet_name) IN ('tou', 'terms', 'licensing'), 'raw_only', 'normalized') AS own_status,
           read_status <> 'ok' OR (own_status = 'normalized' AND file_id IN (FROM clashes)) AS is_bad
    FROM landed_status
    WHERE regexp_matches(file_name, '\.(csv|xlsx)$') AND (sheet_name IS NULL OR row_count IS DISTINCT FROM 0)
)
SELECT *, if(bool_or(is_bad) OVER (PARTITION BY snapshot_date, file_name), 'failed', own_status) AS status FROM parts
