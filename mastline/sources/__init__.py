"""Read landed archives, CSV and Parquet files, and write tables."""
