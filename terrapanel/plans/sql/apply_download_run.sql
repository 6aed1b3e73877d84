SELECT * FROM build_features_from_files
