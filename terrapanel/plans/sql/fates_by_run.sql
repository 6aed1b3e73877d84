-- What becomes of each landed row while its own download run is the newest.
WITH routed AS (
    SELECT file_id, file_name, snapshot_date, row_count, if(is_blank(source_name), NULL, source_name) AS source_name
    FROM landed_status
    LEFT JOIN source_routes USING (file_name)
)
SELECT routed.*,
       CASE WHEN NOT regexp_matches(file_name, '\.(csv|xlsx)$') THEN 'ignored'
            WHEN (snapshot_date, file_name) IN (
                SELECT (snapshot_date, file_name) FROM conversion_verdicts WHERE status = 'failed'
            ) THEN 'failed'
            WHEN status IS NULL THEN 'empty_sheet'
            WHEN status = 'raw_only' THEN 'raw_only'
            WHEN source_name IS NULL THEN 'unrouted'
            WHEN source_role = 'metadata' THEN 'metadata_skipped'
            WHEN source_role IS NULL OR source_name NOT IN (SELECT source FROM source_prefixes) THEN 'missing_handler'
            ELSE 'routed' END AS fate
FROM routed
LEFT JOIN (SELECT file_id, status FROM conversion_verdicts) USING (file_id)
LEFT JOIN cleaning_rules USING (source_name)
