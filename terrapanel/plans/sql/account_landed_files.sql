WITH fated AS (
    SELECT * REPLACE (if(snapshot_date < (SELECT max(snapshot_date) FROM landed_files), 'superseded', fate) AS fate)
    FROM fates_by_run
),
codes AS (
    SELECT file_id, count(*) FILTER (NOT is_blank(iso3)) AS accepted FROM standardize_landed_rows GROUP BY file_id
)
SELECT file_id, file_name, source_name, fate, row_count AS record_count,
       if(fate = 'routed', coalesce(accepted, 0), NULL) AS accepted_rows, row_count - accepted_rows AS rejected_rows
FROM fated
LEFT JOIN codes USING (file_id)
