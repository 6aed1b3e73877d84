SELECT * FROM assemble_feature_table
