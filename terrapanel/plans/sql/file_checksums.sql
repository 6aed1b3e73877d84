SELECT file_id, concat_ws('/', snapshot_date, file_name, sheet_name) AS path, file_name AS filename,
       strlen(content) AS byte_count, sha256(content) AS content_sha256
FROM landed_files
