"""Derive version metadata from landing rows: key, change timestamp, delete flag and row hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from tidemark.functions.hashing import row_hash, row_shape
from tidemark.functions.names import (
    quote_identifiers,
    listed,
    evaluate_once,
    quote_identifier,
)
from tidemark.model import DELETE_FLAG, IDENTITY_COLUMNS, TableSpec, build_schema
from tidemark.operators.schema import conversion_exprs, with_derived_columns
from tidemark.runtime import ensure_parallelism

# Predicate that a timestamped row must satisfy to become a version.
USABLE_ROW_CONDITION = f"effective_from IS NOT NULL AND {DELETE_FLAG} IS NOT NULL"
# Prefix for the raw copy of a cast column, retained because the row hash is computed from raw values.
_LANDED_PREFIX = "_landed_"


def landed_fields(df: DataFrame, spec: TableSpec) -> list[StructField]:
    """Return the fields that hold the raw source values in landing or timestamped rows."""
    fields_by_name = {field.name: field for field in df.schema}
    return [
        fields_by_name.get(_LANDED_PREFIX + name) or fields_by_name[name]
        for name in spec.columns.names
    ]


def landed_hash_expr(df: DataFrame, spec: TableSpec) -> str:
    """Return a SQL expression for the hash that identifies the version of a landing or timestamped row."""
    return row_hash(landed_fields(df, spec), spec.exact_hash)


def change_time_expr(landing_df: DataFrame, spec: TableSpec) -> str:
    """Return a SQL expression for the change timestamp that orders a key's versions; null if missing or unparseable."""
    return conversion_exprs(
        landing_df.schema, build_schema(**{spec.time_column: TimestampNTZType()})
    )[spec.time_column]


def deleted(landing_df: DataFrame, spec: TableSpec) -> str:
    """Return a SQL expression for whether a row is a soft delete: false if the flag is null, null if unparseable."""
    if spec.delete_flag is None:
        return "false"
    flag_expr = conversion_exprs(landing_df.schema, spec.columns)[spec.delete_flag]
    return f"IF({quote_identifier(spec.delete_flag)} IS NULL, false, {flag_expr})"


def dated_rows(
    landing_df: DataFrame, spec: TableSpec, metadata_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``effective_from`` and cast the keys, watermark and delete flag, retaining the given load metadata columns.

    Other columns are left raw so that they are decoded only after deduplication.
    """
    key_exprs = conversion_exprs(landing_df.schema, spec.key_columns)
    cast_exprs = {
        name: expr for name, expr in key_exprs.items() if expr != quote_identifier(name)
    }
    if spec.watermark:
        cast_exprs[spec.watermark] = "effective_from"
    replaced_columns = [
        name
        for name in spec.columns.names
        if name in cast_exprs or name == spec.delete_flag
    ]
    return landing_df.selectExpr(
        "*", f"{evaluate_once(change_time_expr(landing_df, spec))} AS effective_from"
    ).selectExpr(
        *[
            f"{cast_exprs.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in spec.value_columns
        ],
        *[
            f"{quote_identifier(name)} AS {quote_identifier(_LANDED_PREFIX + name)}"
            for name in replaced_columns
        ],
        f"{deleted(landing_df, spec)} AS {DELETE_FLAG}",
        "effective_from",
        *metadata_columns,
    )


def with_identity(timestamped_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``row_hash`` and ``row_shape`` to timestamped rows."""
    return with_derived_columns(
        timestamped_df,
        row_hash=landed_hash_expr(timestamped_df, spec),
        row_shape=row_shape(landed_fields(timestamped_df, spec)),
    )


def identify_rows(
    landing_df: DataFrame, spec: TableSpec, metadata_columns: Sequence[str] = ()
) -> DataFrame:
    """Return all landing rows with their change timestamp and identity columns."""
    hashed_df = with_identity(
        dated_rows(ensure_parallelism(landing_df), spec, metadata_columns), spec
    )
    return hashed_df.drop(*[_LANDED_PREFIX + name for name in spec.columns.names])


def get_usable_rows(
    landing_df: DataFrame, spec: TableSpec, metadata_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows from ``identify_rows`` that have a valid change timestamp and delete flag."""
    return identify_rows(landing_df, spec, metadata_columns).where(USABLE_ROW_CONDITION)


def deduplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    *agg_exprs: str,
    preference: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows by key and ``row_hash``, using partial aggregation before the shuffle.

    Each output row has the ``value_columns`` of the duplicate that sorts first by ``row_shape`` and then
    ``preference``, the earliest ``effective_from``, and the aggregates in ``agg_exprs``.
    """
    payload_columns = [
        "row_shape",
        *(
            name
            for name in value_columns
            if name not in (*keys, "effective_from", *IDENTITY_COLUMNS)
        ),
    ]
    deduplicated_df = df.groupBy(*quote_identifiers(keys), "row_hash").agg(
        F.expr(
            f"min_by(struct({listed(payload_columns)}), struct({listed(['row_shape', *preference])})) AS _least"
        ),
        *map(F.expr, ["min(effective_from) AS effective_from", *agg_exprs]),
    )
    return deduplicated_df.select("*", "_least.*").drop("_least")
