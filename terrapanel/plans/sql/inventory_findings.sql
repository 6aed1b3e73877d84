-- All columns but message, which is free text.
SELECT file_id, check_name, file_name, severity, repeated_rows
FROM (SELECT *, read_status = 'ok' AND dataset_role = 'feature_candidate' AS is_candidate FROM inventory_files),
LATERAL (VALUES
    ('git_lfs', 'error', NULL, read_status = 'lfs_pointer'),
    ('csv_read', 'error', NULL, read_status = 'error'),
    ('country_key', 'error', NULL, is_candidate AND country_column IS NULL),
    ('time_key', 'error', NULL, is_candidate AND coalesce(year_column, date_column) IS NULL),
    ('country_month_year_grain', 'warning', NULL,
        is_candidate AND (country_column || year_column || month_column) IS NULL),
    ('country_month_year_grain', 'warning', duplicate_key_rows, duplicate_key_rows > 0)
) AS finding (check_name, severity, repeated_rows, applies)
WHERE applies
