"""Storage for job outputs: Parquet tables and the subscriber registry."""
