"""Jobs of (spark, data_dir): author corpora, stored files, snapshots, films, wide lines, models."""
