SELECT * FROM snapshot_datasets WHERE snapshot_date = (SELECT max(snapshot_date) FROM landed_files)
