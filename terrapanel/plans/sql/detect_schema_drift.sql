WITH versions AS (
    SELECT file_id, file_name, sheet_name, snapshot_date, lag(snapshot_date) OVER history AS previous_snapshot,
           lag(file_id) OVER history AS previous_id
    FROM landed_status
    WHERE read_status = 'ok'
    WINDOW history AS (PARTITION BY file_name, sheet_name ORDER BY snapshot_date, file_id)
    QUALIFY previous_id IS NOT NULL
)
SELECT versions.file_id, header_slug AS column_name, file_name, sheet_name, snapshot_date, previous_snapshot,
       if(min(headers.file_id) = versions.file_id, 'added', 'removed') AS change
FROM versions
JOIN landed_headers AS headers ON headers.file_id IN (versions.file_id, previous_id)
GROUP BY versions.file_id, header_slug, file_name, sheet_name, snapshot_date, previous_snapshot
HAVING count(DISTINCT headers.file_id) = 1
