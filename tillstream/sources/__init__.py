"""Data sources and sinks: Parquet tables, CSV files, the keyed log and the store."""
