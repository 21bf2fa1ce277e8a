"""Storage layer: Parquet tables, file system operations and shared scratch storage."""
