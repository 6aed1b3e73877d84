WITH shapes AS (
    SELECT file_id, max(record_number) AS row_count, max(position) AS column_count
    FROM landed_fields
    GROUP BY file_id
    HAVING max(position) = max(position) FILTER (record_number = 0)
),
files AS (
    SELECT *, starts_with(content, 'version https://git-lfs.') AS is_pointer,
           regexp_replace(file_name, '\.[^.]*$', '') AS stem
    FROM landed_files
)
SELECT files.*, slug(stem) AS dataset, row_count, column_count,
       CASE WHEN is_pointer THEN 'lfs_pointer' WHEN row_count IS NULL THEN 'error' ELSE 'ok' END AS read_status
FROM files
LEFT JOIN shapes ON shapes.file_id = files.file_id AND NOT is_pointer
