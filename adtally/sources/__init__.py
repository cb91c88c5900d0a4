"""Data sources and sinks: Parquet directories and relational databases."""
