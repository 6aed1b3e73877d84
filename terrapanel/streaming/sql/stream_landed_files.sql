WITH newest AS (
    SELECT DISTINCT ON (file_name, sheet_name)
           file_name, [sheet_name] AS sheet, file_id AS current_file_id, row_count, sha256(content) AS content_sha256
    FROM landed_status
    WHERE read_status = 'ok'
    ORDER BY snapshot_date DESC, file_id DESC
),
artifacts AS (
    SELECT file_name, sheet_name, [sheet_name] AS sheet, count(*) AS versions,
           count(*) FILTER (read_status <> 'ok') AS unreadable_versions, max(snapshot_date) AS latest_snapshot
    FROM landed_status
    GROUP BY ALL
)
SELECT * EXCLUDE sheet FROM artifacts LEFT JOIN newest USING (file_name, sheet)
