SELECT file_id, record_number, list(present(text) ORDER BY position) AS fields
FROM landed_fields
WHERE record_number > 0 AND file_id IN (SELECT file_id FROM landed_status WHERE read_status = 'ok')
GROUP BY ALL
