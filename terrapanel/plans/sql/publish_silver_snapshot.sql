SELECT * FROM replace_silver_snapshot
