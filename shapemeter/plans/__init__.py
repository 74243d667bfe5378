"""Jobs of (spark, data_dir) -> DataFrame over the shape tables."""
