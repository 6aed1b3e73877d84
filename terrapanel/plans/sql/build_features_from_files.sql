SELECT * EXCLUDE (snapshot_date) FROM cells_by_run WHERE snapshot_date = (SELECT max(snapshot_date) FROM landed_files)
