WITH wanted AS (
    SELECT unnest((SELECT list(DISTINCT snapshot_date) FROM landed_files)) AS snapshot_date,
           expected_filename AS file_name
    FROM source_registry
    UNION
    SELECT snapshot_date, file_name FROM landed_files
)
SELECT snapshot_date, file_name, count(file_id) AS landed_rows,
       count(*) FILTER (read_status <> 'ok') AS unreadable_rows,
       CASE WHEN landed_rows = 0 THEN 'missing'
            WHEN file_name NOT IN (SELECT expected_filename FROM source_registry) THEN 'unregistered'
            WHEN unreadable_rows > 0 THEN 'unreadable'
            ELSE 'complete' END AS status
FROM wanted
LEFT JOIN landed_status USING (snapshot_date, file_name)
GROUP BY snapshot_date, file_name
