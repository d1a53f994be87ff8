"""A source for tables of any format that are registered in the Spark catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.names import quote_identifier
from tidemark.sources.base import Source
from tidemark.sources.catalog import Catalog


@dataclass(frozen=True)
class MetastoreSource(Source):
    """Reads the tables of one metastore database. Views are not replicated."""

    spark: SparkSession
    schema_name: str

    def discover(self) -> Catalog:
        """Discover the database's tables, excluding views and temporary tables."""
        tables = self.spark.catalog.listTables(self.schema_name)
        names = [
            table.name
            for table in tables
            if not table.isTemporary and table.tableType != "VIEW"
        ]
        return Catalog.of(self.schema_name, dict.fromkeys(names))

    def schema_names(self) -> list[str]:
        """Return the names of all databases in the current catalog."""
        return [database.name for database in self.spark.catalog.listDatabases()]

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table, refreshing Spark's cached metadata first to pick up new files."""
        qualified_name = f"{self.schema_name}.{quote_identifier(table)}"
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)
