"""Data sources and sinks: Parquet folders, the source database, and published tables."""
