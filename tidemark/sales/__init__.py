"""Jobs and reports for the ``sales`` schema. Each takes a SparkSession and the directory that holds the tables.

They apply the generic operators to this schema's tables, dates and thresholds. Jobs that write tables use a new
warehouse under ``spark.checkpoint.dir`` and return the data read back from it; the data directory is never modified.
Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, which the tests use as a reference.
"""
