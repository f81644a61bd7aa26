"""Sinks for partitioned Parquet tables and message topics that tolerate retried writes."""
