SELECT * FROM (VALUES
    (1, 'standardize', 'standardize_conflict_workbooks', (SELECT count(*) FROM standardize_conflict_workbooks)),
    (1, 'standardize', 'standardize_flat_sources', (SELECT count(*) FROM standardize_flat_sources)),
    (2, 'inventory', 'profile_source_columns', (SELECT count(*) FROM profile_source_columns)),
    (3, 'clean', 'clean_all_sources', (SELECT count(*) FROM clean_all_sources)),
    (3, 'clean', 'cleaning_reject_rows', (SELECT count(*) FROM cleaning_reject_rows)),
    (4, 'assemble', 'assemble_feature_table', (SELECT count(*) FROM assemble_feature_table)),
    (4, 'assemble', 'feature_table_long', (SELECT count(*) FROM feature_table_long)),
    (5, 'explore', 'missingness_report', (SELECT count(*) FROM missingness_report)),
    (5, 'explore', 'source_coverage_summary', (SELECT count(*) FROM source_coverage_summary)),
    (5, 'explore', 'country_temporal_coverage', (SELECT count(*) FROM country_temporal_coverage)),
    (5, 'explore', 'numeric_correlations', (SELECT count(*) FROM numeric_correlations)),
    (6, 'engineer', 'engineer_features', (SELECT count(*) FROM engineer_features)),
    (7, 'export', 'export_feature_files', (SELECT count(*) FROM export_feature_files))
) AS outputs (stage_number, stage, output, output_rows)
