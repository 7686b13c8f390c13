"""Data sources: Parquet tables, relational databases and CSV dumps."""
