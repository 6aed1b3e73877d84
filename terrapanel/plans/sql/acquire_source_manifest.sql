SELECT source_id, file_id, snapshot_date, source_family, file_name AS filename, sheet_name, file_type,
       url AS canonical_source_url, retrieved_at_utc, strlen(content) AS byte_count, sha256(content) AS content_sha256,
       resource_id, resource_name
FROM source_registry
JOIN choose_catalog_resource USING (source_id)
JOIN landed_files ON file_name = expected_filename
WHERE chosen_by <> 'none'
