"""Statistical models for the panel. Rows stay in Spark; only feature-by-feature matrices are solved locally."""
