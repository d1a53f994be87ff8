"""Table and column metadata for a source schema, and the mapping from source types to landing types."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lower,
    sort_array,
    upper,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.model import LOAD_COLUMNS, build_schema

# Maps SQL type names to Spark landing types. Decimals keep their precision; all other types land as strings.
_LANDING_TYPES = {
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "real": FloatType(),
    "double precision": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp without time zone": TimestampNTZType(),
    "timestamp with time zone": TimestampType(),
}
_MAX_PRECISION = 38

# One row per column of each table or view, as reported by ``information_schema``.
LISTING_SCHEMA = build_schema(
    table_schema=StringType(),
    table_name=StringType(),
    table_type=StringType(),
    column_name=StringType(),
    ordinal_position=IntegerType(),
    data_type=StringType(),
    character_maximum_length=IntegerType(),
    numeric_precision=IntegerType(),
    numeric_scale=IntegerType(),
)


@dataclass(frozen=True)
class SourceColumn:
    """Column metadata as reported by the source."""

    name: str
    data_type: str | None
    max_length: int | None = None
    precision: int | None = None
    scale: int | None = None

    @property
    def landing_type(self) -> DataType:
        """The column's Spark type in the landing table."""
        sql_type = (self.data_type or "").lower()
        fits_decimal = (
            self.precision
            and self.scale is not None
            and 0 <= self.scale <= self.precision <= _MAX_PRECISION
        )
        if sql_type == "numeric" and fits_decimal:
            return DecimalType(self.precision, self.scale)
        return _LANDING_TYPES.get(sql_type, StringType())


@dataclass(frozen=True)
class SourceTable:
    """Metadata for a source table.

    Attributes:
        name: the source table name, qualified as ``schema.table`` if several schemas are replicated together.
        landing_name: the name of its landing table.
        columns: its visible columns in order, or ``None`` if they can only be determined by reading the table.
        origin: its source schema name and unqualified table name.
    """

    name: str
    landing_name: str
    columns: tuple[SourceColumn, ...] | None
    origin: tuple[str, str]

    @property
    def schema(self) -> StructType:
        """The table's Spark schema, using the landing types."""
        return build_schema(
            **{column.name: column.landing_type for column in self.columns or ()}
        )

    @property
    def shadowed(self) -> bool:
        """Whether the unsuffixed landing name is taken by another table whose name differs only in case."""
        return self.landing_name != self.name.upper()


@dataclass(frozen=True)
class Catalog:
    """The base tables of one source schema, or of all schemas matching a pattern."""

    schema_name: str
    tables: tuple[SourceTable, ...]

    @classmethod
    def of(
        cls,
        schema_name: str,
        columns_by_table: dict[str, tuple[SourceColumn, ...] | None],
    ) -> Catalog:
        """Build a catalog with upper-case landing names, numbered on collision. Tables with no columns sort last."""
        name_counts: Counter[str] = Counter()
        tables = []
        for name in sorted(
            columns_by_table, key=lambda table: (columns_by_table[table] == (), table)
        ):
            name_counts[name.upper()] += 1
            suffix = (
                f"#{name_counts[name.upper()]}" if name_counts[name.upper()] > 1 else ""
            )
            tables.append(
                SourceTable(
                    name,
                    name.upper() + suffix,
                    columns_by_table[name],
                    (schema_name, name),
                )
            )
        return cls(schema_name, tuple(tables))

    @classmethod
    def spanning(cls, pattern: str, catalogs: Iterable[Catalog]) -> Catalog:
        """Merge catalogs, qualifying table and landing names with their schema so that target tables do not collide."""
        tables = [
            replace(
                table,
                name=".".join(table.origin),
                landing_name=f"{table.origin[0].upper()}.{table.landing_name}",
            )
            for catalog in catalogs
            for table in catalog.tables
        ]
        if len({table.landing_name for table in tables}) < len(tables):
            raise ValueError(
                f"some schemas like {pattern!r} differ only in case, and need replicas of their own"
            )
        return cls(pattern, tuple(tables))

    @classmethod
    def from_listing(
        cls, listing_df: DataFrame, schema_name: str, include_views: bool = False
    ) -> Catalog:
        """Build a catalog of one schema's base tables, and optionally its views, from a ``LISTING_SCHEMA`` listing.

        The listing is only metadata, one row per column. It is collected because Spark needs schemas to plan queries.
        """
        filtered_df = listing_df.where(col("table_schema") == schema_name)
        if not include_views:
            filtered_df = filtered_df.where("table_type = 'BASE TABLE'")
        rows_by_table: dict[str, list[Row]] = defaultdict(list)
        for row in filtered_df.collect():
            rows_by_table[row.table_name].append(row)
        return cls.of(
            schema_name,
            {
                name: _build_ordered_columns(rows)
                for name, rows in rows_by_table.items()
            },
        )

    def table(self, name: str) -> SourceTable | None:
        """Look up a table by its exact, case-sensitive name."""
        return next((table for table in self.tables if table.name == name), None)


def landing_columns(listing_df: DataFrame, schema_name: str) -> DataFrame:
    """Return a schema's landing columns as ``landing_table``, ``column_no``, ``column_name`` and ``landing_type``."""
    when_clauses = " ".join(
        f"WHEN '{sql_type}' THEN '{spark_type.simpleString()}'"
        for sql_type, spark_type in _LANDING_TYPES.items()
    )
    fits_decimal = f"numeric_precision BETWEEN 1 AND {_MAX_PRECISION} AND numeric_scale BETWEEN 0 AND numeric_precision"
    landing_type_expr = f"""CASE lower(data_type) {when_clauses}
        WHEN 'numeric' THEN IF({fits_decimal}, format_string('decimal(%d,%d)', numeric_precision, numeric_scale), 'string')
        ELSE 'string' END"""
    column_struct = f"""struct(ordinal_position IS NULL AS unplaced, ordinal_position,
        struct(column_name, {landing_type_expr} AS landing_type) AS described)"""
    load_columns = ", ".join(
        f"struct('{field.name}' AS column_name, '{field.dataType.simpleString()}' AS landing_type)"
        for field in LOAD_COLUMNS
    )
    source_column = when(
        ~lower("column_name").isin(LOAD_COLUMNS.names), expr(column_struct)
    )
    return (
        listing_df.where(col("table_schema") == schema_name)
        .where("table_type = 'BASE TABLE' AND column_name IS NOT NULL")
        .groupBy("table_name")
        .agg(sort_array(collect_list(source_column)).alias("columns"))
        .groupBy(upper("table_name").alias("landing_table"))
        .agg(
            expr(
                f"concat(min_by(columns, table_name).described, array({load_columns})) AS columns"
            )
        )
        .selectExpr("landing_table", "posexplode(columns) AS (place, column)")
        .selectExpr("landing_table", "place + 1 AS column_no", "column.*")
    )


def _build_ordered_columns(rows: list[Row]) -> tuple[SourceColumn, ...]:
    column_rows = [row for row in rows if row.column_name is not None]
    column_rows.sort(
        key=lambda row: (
            row.ordinal_position is None,
            row.ordinal_position or 0,
            row.column_name,
        )
    )
    return tuple(
        SourceColumn(
            row.column_name,
            row.data_type,
            row.character_maximum_length,
            row.numeric_precision,
            row.numeric_scale,
        )
        for row in column_rows
    )
