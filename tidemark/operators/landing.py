"""Landing table maintenance: rejected rows, deduplication, hash collisions and cast failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tidemark.functions.hashing import may_collide, row_hash, row_shape
from tidemark.functions.names import quote_identifiers, listed, quote_identifier
from tidemark.model import TableSpec
from tidemark.operators.schema import conversion_exprs
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import (
    change_time_expr,
    deleted,
    landed_fields,
    landed_hash_expr,
)
from tidemark.runtime import ensure_parallelism
from tidemark.scratch import materialize_if_large


def _reject_reason_expr(landing: DataFrame, spec: TableSpec) -> str:
    return f"""CASE
        WHEN {quote_identifier(spec.time_column)} IS NULL THEN 'null_watermark'
        WHEN {change_time_expr(landing, spec)} IS NULL THEN 'bad_watermark'
        WHEN {deleted(landing, spec)} IS NULL THEN 'bad_delete_flag' END"""


def rejected_rows(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the full landing rows excluded from history, with ``reject_reason`` and the invalid ``reject_text``."""
    delete_flag_expr = (
        quote_identifier(spec.delete_flag) if spec.delete_flag else "NULL"
    )
    reject_text_expr = f"IF(reject_reason = 'bad_delete_flag', CAST({delete_flag_expr} AS STRING), CAST({quote_identifier(spec.time_column)} AS STRING))"
    checked_df = landing.selectExpr(
        "*", f"{_reject_reason_expr(landing, spec)} AS reject_reason"
    )
    return checked_df.where("reject_reason IS NOT NULL").selectExpr(
        "*", f"{reject_text_expr} AS reject_text"
    )


def rejects_with_lost_keys(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rejected rows, setting ``key_lost`` when a key has no usable rows and is thus absent from history."""
    all_rejected = F.expr(
        f"bool_and({_reject_reason_expr(landing, spec)} IS NOT NULL) AS key_lost"
    )
    lost_keys_df = (
        landing.groupBy(*quote_identifiers(spec.keys))
        .agg(all_rejected)
        .where("key_lost")
    )
    flagged_df = salted_join(
        rejected_rows(landing, spec),
        materialize_if_large(lost_keys_df),
        spec.keys,
        "left",
        null_safe=True,
    )
    return flagged_df.fillna(False, ["key_lost"])


def compact(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate ``landing`` by key and row hash without changing the history it produces.

    Keeps the first row by shape and then ingestion time, with the group's earliest ``ingested_at``. The output has the
    landing columns, then ``row_hash``, then ``_merged``: a struct of the ``copies`` count and ``last_ingested_at``.
    """
    payload_columns = [
        name for name in landing.columns if name not in (*spec.keys, "ingested_at")
    ]
    rank_expr = f"struct({row_shape(landed_fields(landing, spec))}, ingested_at IS NULL, ingested_at)"
    hashed_df = ensure_parallelism(landing).selectExpr(
        "*", f"{landed_hash_expr(landing, spec)} AS row_hash", f"{rank_expr} AS _rank"
    )
    deduplicated_df = hashed_df.groupBy(*quote_identifiers(spec.keys), "row_hash").agg(
        F.expr(f"min_by(struct({listed(payload_columns)}), _rank) AS _least"),
        F.expr("min(ingested_at) AS ingested_at"),
        F.expr(
            "struct(count(*) AS copies, max(ingested_at) AS last_ingested_at) AS _merged"
        ),
    )
    return deduplicated_df.select("*", "_least.*").select(
        *quote_identifiers(landing.columns), "row_hash", "_merged"
    )


def find_hash_collisions(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the key and hash pairs shared by multiple distinct rows, with ``variants`` and ``landing_rows`` counts.

    Only rows with null, empty or delimiter-containing strings can collide, so only those are hashed and shuffled.
    """
    fields = landed_fields(landing, spec)
    keys = quote_identifiers(spec.keys)
    candidates_df = landing.where(may_collide(fields))
    hashed_df = candidates_df.selectExpr(
        *keys, f"{row_hash(fields)} AS row_hash", f"{row_shape(fields)} AS row_shape"
    )
    count_aggs = F.expr("count(DISTINCT row_shape) AS variants"), F.expr(
        "count(*) AS landing_rows"
    )
    return hashed_df.groupBy(*keys, "row_hash").agg(*count_aggs).where("variants > 1")


def count_cast_failures(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the values that fail to cast for each column whose landing type differs from its history type."""
    cast_exprs = conversion_exprs(landing.schema, spec.columns)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(spec.columns[name].dataType.simpleString()).alias("history_type"),
            F.expr("count(*) AS landing_rows"),
            F.expr(f"count_if({quote_identifier(name)} IS NULL) AS null_values"),
            F.expr(f"count({quote_identifier(name)}) - count({expr}) AS bad_values"),
        )
        for name, expr in cast_exprs.items()
    ]
    converted_columns = [
        name for name, expr in cast_exprs.items() if expr != quote_identifier(name)
    ]
    stats_df = (
        ensure_parallelism(landing)
        .agg(array(*column_stats).alias("per_column"))
        .select(inline("per_column"))
    )
    return stats_df.where(col("column_name").isin(converted_columns))
