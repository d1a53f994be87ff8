"""Data sources: JDBC databases, folders of exported files, the Spark catalog and JSON Lines files."""
