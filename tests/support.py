"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark import Source
from tidemark.files import VersionedDocument
from tidemark.runtime import create_local_df
from tidemark.sources.catalog import Catalog

# Schemas for a small test table: typed in the source, with raw string columns in the landing layer.
ITEMS = "id BIGINT, name STRING, updated_at TIMESTAMP_NTZ"
LANDED_ITEMS_SCHEMA = "id BIGINT, name STRING, updated_at STRING, is_deleted STRING, ingested_at TIMESTAMP_NTZ"


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=number)


def to_millis_string(timestamp: datetime) -> str:
    """Format a timestamp as the epoch-millisecond string used in landing tables."""
    return str((timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1))


def item(
    key: int,
    name: str | None,
    updated_day: float,
    is_deleted: str | None = None,
    landed: float = 100,
) -> tuple:
    """Build a ``LANDED_ITEMS_SCHEMA`` row updated and ingested at the given day offsets."""
    return key, name, to_millis_string(day(updated_day)), is_deleted, day(landed)


def collect_sorted_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, selecting ``expressions`` if given."""
    rows = (df.selectExpr(*expressions) if expressions else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, expression: str) -> list:
    """Collect the values of a single SQL expression in ascending order."""
    return [value for (value,) in collect_sorted_rows(df, expression)]


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison, rounding floats to nine significant digits."""

    def normalize_value(value):
        return float(f"{value:.9g}") if isinstance(value, float) else value

    return Counter(
        zip(*[map(normalize_value, column.to_pylist()) for column in table.columns])
    )


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


class MemorySource(Source):
    """An in-memory source whose tables a test can modify between runs."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.tables = spark, {}

    def put(self, table: str, rows: list[tuple], schema: str = ITEMS) -> MemorySource:
        self.tables[table] = create_local_df(self.spark, rows, schema)
        return self

    def discover(self) -> Catalog:
        return Catalog.of("shop", dict.fromkeys(self.tables))

    def read(self, table: str) -> DataFrame:
        return self.tables[table]


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_publishing(path: str) -> Iterator[None]:
    """Simulate a crash just before any job commits a change to a table or watermark under ``path``."""
    original_add = VersionedDocument.add

    def add_or_raise(document: VersionedDocument, number: int, content: dict) -> None:
        if document.folder.startswith(f"{path}/"):
            raise Stopped(path)
        original_add(document, number, content)

    with patch.object(VersionedDocument, "add", add_or_raise):
        yield
