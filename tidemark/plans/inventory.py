"""Profile a source schema before replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import TableFilter
from tidemark.model import DEFAULT_WATERMARK
from tidemark.operators.profile import profile_columns
from tidemark.runtime import union_by_table
from tidemark.sources.base import Source
from tidemark.sources.catalog import Catalog


def inventory(
    spark: SparkSession,
    source: Source,
    table_filter: TableFilter = TableFilter(),
    watermark_column: str | None = DEFAULT_WATERMARK,
    declared: Catalog | None = None,
) -> DataFrame:
    """Profile every table that matches the filter, returning one row per column.

    Each row has the column's declared type and null count, plus the table's row count and latest change time.
    Each table is scanned once. Declared types come from the ``declared`` catalog, which defaults to the source's own.
    """
    catalog = source.discover()
    table_names = [
        table.name
        for table in catalog.tables
        if table_filter.admits(table.name) and table.columns != ()
    ]
    if not table_names:
        raise ValueError(
            f"schema {catalog.schema_name} has no table that the filter admits"
        )

    def profile_table(name: str) -> DataFrame:
        catalog_table = (declared or catalog).table(name)
        declared_types = {
            column.name: column.data_type
            for column in (catalog_table and catalog_table.columns) or ()
        }
        return profile_columns(source.read(name), declared_types, watermark_column)

    return union_by_table(spark, table_names, profile_table)
