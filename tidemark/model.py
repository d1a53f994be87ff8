"""Replication metadata columns and the specification of a table tracked with SCD2 history."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Added to every landing row. These are load metadata, so they are excluded from row hashes and history tables.
LOAD_COLUMNS = build_schema(
    source_system=StringType(),
    source_table=StringType(),
    source_schema=StringType(),
    replication_mode=StringType(),
    ingested_at=TimestampNTZType(),
)

DEFAULT_WATERMARK = "updated_at"
DELETE_FLAG = "is_deleted"

# A version's position in its key's version chain. Intervals are start-inclusive and end-exclusive.
SCD2_COLUMNS = ("effective_from", "effective_to", "is_current", "version")
# Used to match a redelivered row to its stored version.
IDENTITY_COLUMNS = ("row_hash", "row_shape")
# Sentinel end timestamp for open intervals.
OPEN_END_TIMESTAMP = datetime(9999, 12, 31)


def find_column(names: Iterable[str], target: str | None) -> str | None:
    """Return the first case-insensitive match for ``target`` in ``names``, or None."""
    return next(
        (name for name in names if target and name.lower() == target.lower()), None
    )


def source_columns(schema: StructType) -> StructType:
    """Return ``schema`` without the columns whose names match a load metadata column."""
    return build_schema(
        **{
            field.name: field.dataType
            for field in schema
            if field.name.lower() not in LOAD_COLUMNS.names
        }
    )


def landing_schema(schema: StructType) -> StructType:
    """Return the source columns of ``schema`` followed by the load metadata columns."""
    return StructType([*source_columns(schema), *LOAD_COLUMNS])


@dataclass(frozen=True)
class TableSpec:
    """Defines how a table's landing rows are converted to SCD2 versions.

    Attributes:
        columns: the source columns, in order, with their history table types.
        keys: the business key columns; if empty, the whole table forms one version chain.
        watermark: the change timestamp column; if None, a version takes effect at its first ingestion time.
        delete_flag: the soft-delete column; if None, rows are never treated as deleted.
        exact_hash: whether rows that differ only in null versus empty string, or in which column contains a ``|``,
            are distinct versions.
    """

    columns: StructType
    keys: tuple[str, ...]
    watermark: str | None
    delete_flag: str | None
    exact_hash: bool = False

    @classmethod
    def infer(
        cls,
        schema: StructType,
        keys: Sequence[str] | None = None,
        watermark: str | None = DEFAULT_WATERMARK,
        types: StructType | None = None,
        exact_hash: bool = False,
    ) -> TableSpec:
        """Infer a table spec from a landing schema.

        ``keys`` defaults to the first column. ``types`` gives the target types of columns ingested as strings.
        """
        source_types = {field.name: field.dataType for field in source_columns(schema)}
        if not source_types:
            raise ValueError("the table has no source columns")
        if reserved := [
            name
            for name in source_types
            if name.lower() in SCD2_COLUMNS + IDENTITY_COLUMNS
        ]:
            raise ValueError(
                f"source columns {reserved} are named like history columns"
            )
        if missing_keys := [
            key for key in keys or () if not find_column(source_types, key)
        ]:
            raise ValueError(f"key columns {missing_keys} are not in the table")

        watermark = find_column(source_types, watermark)
        delete_flag = find_column(source_types, DELETE_FLAG)
        overrides = {
            field.name: field.dataType
            for field in types or ()
            if source_types.get(field.name) == StringType()
        }
        overrides |= {watermark: TimestampNTZType(), delete_flag: BooleanType()}
        columns = build_schema(
            **{
                name: overrides.get(name, data_type)
                for name, data_type in source_types.items()
            }
        )
        resolved_keys = (
            columns.names[:1]
            if keys is None
            else [find_column(source_types, key) for key in keys]
        )
        return cls(columns, tuple(resolved_keys), watermark, delete_flag, exact_hash)

    @property
    def key_columns(self) -> StructType:
        """The key columns with their types."""
        return StructType([self.columns[key] for key in self.keys])

    @property
    def value_columns(self) -> list[str]:
        """The columns of the current table: all source columns except the delete flag."""
        return [name for name in self.columns.names if name != self.delete_flag]

    @property
    def time_column(self) -> str:
        """The landing column that provides a row's change timestamp."""
        return self.watermark or "ingested_at"
