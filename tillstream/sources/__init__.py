"""Data sources: Parquet tables, message topics, recorded topics and SQL databases."""
