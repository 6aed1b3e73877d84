SELECT file_id, position, text AS header, slug(text) AS header_slug
FROM landed_fields
WHERE record_number = 0 AND file_id IN (SELECT file_id FROM landed_status WHERE read_status = 'ok')
