"""Data sources and sinks: Parquet folders, CSV files, catalogs and SQL databases."""
