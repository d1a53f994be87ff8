"""Conform DataFrames to a table schema and add load metadata columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import StringType, StructType

from tidemark.functions.names import quote_identifiers, quote_identifier
from tidemark.functions.text import convert, decode
from tidemark.functions.times import instant
from tidemark.model import source_columns


def conversion_exprs(
    source_schema: StructType, target_schema: StructType
) -> dict[str, str]:
    """Map each target column to its SQL conversion expression, or null if missing. Names match case-insensitively."""
    source_fields = {field.name.lower(): field for field in source_schema}
    expressions = {}
    for field in target_schema:
        if source_field := source_fields.get(field.name.lower()):
            expressions[field.name] = convert(
                quote_identifier(source_field.name),
                source_field.dataType,
                field.dataType,
            )
        else:
            expressions[field.name] = f"CAST(NULL AS {field.dataType.simpleString()})"
    return expressions


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert ``df`` to exactly ``schema``, parsing or formatting strings. Missing or unparseable values are null."""
    return df.selectExpr(
        *[
            f"{expr} AS {quote_identifier(name)}"
            for name, expr in conversion_exprs(df.schema, schema).items()
        ]
    )


def first_unparseable_column(
    source_schema: StructType, target_schema: StructType
) -> Column | None:
    """Build an expression naming each row's first unparseable string column, or ``None`` if nothing needs parsing."""
    string_columns = {
        field.name.lower(): quote_identifier(field.name)
        for field in source_schema
        if field.dataType == StringType()
    }
    failure_exprs = [
        when(
            F.expr(
                f"{column} IS NOT NULL AND {decode(column, field.dataType)} IS NULL"
            ),
            field.name,
        )
        for field in target_schema
        if field.dataType != StringType()
        and (column := string_columns.get(field.name.lower()))
    ]
    return coalesce(*failure_exprs) if failure_exprs else None


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of ``df`` that appear in ``schema``, leaving the others unchanged."""
    target_schema = StructType([field for field in schema if field.name in df.columns])
    return with_derived_columns(df, **conversion_exprs(df.schema, target_schema))


def with_derived_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def add_load_columns(
    df: DataFrame, system: str, schema: str, table: str, mode: str, run_time: datetime
) -> DataFrame:
    """Append the five load metadata columns, replacing any source columns with the same names."""
    return df.select(
        *quote_identifiers(source_columns(df.schema).names),
        lit(system).alias("source_system"),
        lit(table).alias("source_table"),
        lit(schema).alias("source_schema"),
        lit(mode).alias("replication_mode"),
        F.expr(instant(run_time.replace(microsecond=0))).alias("ingested_at"),
    )
