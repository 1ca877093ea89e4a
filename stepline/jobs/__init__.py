"""Ready-made jobs: functions of (spark, data_dir) over a folder of Parquet tables."""
