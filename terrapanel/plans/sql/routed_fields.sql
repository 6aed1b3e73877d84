SELECT * EXCLUDE (snapshot_date)
FROM routed_fields_by_run
WHERE snapshot_date = (SELECT max(snapshot_date) FROM landed_files)
