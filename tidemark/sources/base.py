"""The base interface for replication sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.model import find_column
from tidemark.operators.extract import filter_changed_since, watermark_time_expr
from tidemark.sources.catalog import Catalog, SourceTable


class Source(ABC):
    """A database schema that can be replicated. Subclasses only need to implement ``discover`` and ``read``."""

    # Whether the source can read a range of change timestamps without a full table scan.
    reads_ranges: ClassVar[bool] = False

    @abstractmethod
    def discover(self) -> Catalog:
        """Return a catalog of the tables currently in the schema."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    def read_changed(
        self, table: str, watermark_column: str, after: datetime | None
    ) -> DataFrame:
        """Read the rows whose watermark column is later than ``after``, or is non-null if ``after`` is ``None``.

        The predicate is pushed down to the scan, which skips older files and row groups.
        """
        return filter_changed_since(self.read(table), watermark_column, after)

    def newest_change(self, table: str, watermark_column: str) -> datetime | None:
        """Return the maximum of the watermark column, or ``None`` if the column is missing or has no values."""
        df = self.read(table)
        if not find_column(df.columns, watermark_column):
            return None
        return df.selectExpr(
            f"max({watermark_time_expr(df, watermark_column)})"
        ).first()[0]

    def schema_names(self) -> list[str]:
        """Return the names of all schemas the source can access, including this one."""
        return [self.discover().schema_name]

    def in_schema(self, name: str) -> Source:
        """Return a source for the given schema."""
        return replace(self, schema_name=name)

    def shared_by(self, num_readers: int) -> Source:
        """Return a source with its connection limit, if any, divided among ``num_readers`` concurrent readers."""
        return self

    def types_of(self, table: SourceTable) -> StructType:
        """Return a table's schema from the catalog, or from the table itself if the catalog has no column metadata."""
        return self.read(table.name).schema if table.columns is None else table.schema
