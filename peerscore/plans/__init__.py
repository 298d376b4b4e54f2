"""End-to-end jobs: each reads a folder of input tables and returns a DataFrame.

Every job function takes ``(spark, base_dir)`` where ``base_dir`` holds one
Parquet file per table (``players.parquet``, ``season_stats.parquet``, ...).
"""
