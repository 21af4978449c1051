"""Data sources and sinks: Parquet folders, the store, CSV, JDBC and bucketed tables."""
