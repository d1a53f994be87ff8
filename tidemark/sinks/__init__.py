"""Data sinks: published Parquet tables and watermark storage."""
