"""End-to-end jobs: each reads the raw tables of a data folder and returns a result.

Each public function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds
one Parquet table per name (``projects.parquet``, ``credits.parquet``, ...).
"""
