WITH per_file AS (
    SELECT file_id, count(*) FILTER (severity = 'error') AS errors, count(*) FILTER (severity = 'warning') AS warnings
    FROM landed_files
    LEFT JOIN inventory_findings USING (file_id)
    GROUP BY file_id
)
SELECT snapshot_date, count(*) AS inspected_files, count(row_count) AS readable_files,
       coalesce(sum(row_count), 0)::BIGINT AS records, sum(errors)::BIGINT AS error_findings,
       sum(warnings)::BIGINT AS warning_findings, count(*) FILTER (errors > 0) AS files_with_errors,
       count(*) FILTER (errors + warnings = 0) AS files_without_findings
FROM landed_status
JOIN per_file USING (file_id)
GROUP BY snapshot_date
