"""Source that combines multiple schemas from one database."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from tidemark.config import matches_like_pattern
from tidemark.sources.base import Source
from tidemark.sources.catalog import Catalog


@dataclass(frozen=True)
class MultiSchemaSource(Source):
    """Reads schemas in the database of ``source`` that match a SQL ``LIKE`` pattern. Tables are ``schema.table``."""

    source: Source
    pattern: str

    @property
    def reads_ranges(self) -> bool:
        """Whether the underlying source uses range reads."""
        return self.source.reads_ranges

    def discover(self) -> Catalog:
        """Return a catalog of the tables in all schemas that currently match the pattern."""
        schemas = sorted(
            schema
            for schema in self.source.schema_names()
            if matches_like_pattern(schema, self.pattern)
        )
        if dotted_schemas := [schema for schema in schemas if "." in schema]:
            raise ValueError(
                f"schemas {dotted_schemas} have a dot in their name, and need a replica of their own"
            )
        return Catalog.spanning(
            self.pattern,
            [self.source.in_schema(schema).discover() for schema in schemas],
        )

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""
        schema, table_name = table.split(".", 1)
        return self.source.in_schema(schema).read(table_name)

    def read_changed(
        self, table: str, watermark: str, after: datetime | None
    ) -> DataFrame:
        """Read the rows past a watermark, delegating to the source for the table's schema."""
        schema, table_name = table.split(".", 1)
        return self.source.in_schema(schema).read_changed(table_name, watermark, after)

    def newest_change(self, table: str, watermark: str) -> datetime | None:
        """Return the maximum value of the watermark column, delegating to the source for the table's schema."""
        schema, table_name = table.split(".", 1)
        return self.source.in_schema(schema).newest_change(table_name, watermark)

    def shared_by(self, num_readers: int) -> MultiSchemaSource:
        """Return a copy with the connection limit divided among ``num_readers`` concurrent readers."""
        return replace(self, source=self.source.shared_by(num_readers))
