"""Profile a source table before replication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, struct

from tidemark.functions.names import quote_identifiers, quote_identifier
from tidemark.functions.times import instant
from tidemark.model import DEFAULT_WATERMARK, find_column
from tidemark.operators.extract import watermark_time_expr
from tidemark.operators.skew import salted_join
from tidemark.scratch import materialize_if_large


def profile_columns(
    df: DataFrame,
    declared_types: Mapping[str, str | None],
    watermark: str | None = DEFAULT_WATERMARK,
) -> DataFrame:
    """Return each column's position, type and null count, plus the table's row count and max watermark, in one scan."""
    watermark_expr = (
        watermark_time_expr(df, watermark)
        if find_column(df.columns, watermark)
        else instant(None)
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            expr(f"{position} AS column_no"),
            lit(declared_types.get(name)).cast("string").alias("data_type"),
            expr(f"count_if({quote_identifier(name)} IS NULL) AS null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    stats_df = df.agg(
        array(*column_stats).alias("per_column"),
        expr("count(*) AS row_count"),
        expr(f"max({watermark_expr}) AS max_watermark"),
    )
    return stats_df.selectExpr("inline(per_column)", "row_count", "max_watermark")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], watermark: str = DEFAULT_WATERMARK
) -> DataFrame:
    """Return the keys that occur more than once. A key is ``ambiguous`` if distinct rows share its latest change time.

    Keys are counted separately first, so full rows are shuffled only for duplicate keys.
    """
    key_columns = quote_identifiers(keys)
    duplicate_keys_df = (
        df.groupBy(*key_columns)
        .agg(expr("count(*) AS _copies"))
        .where("_copies > 1")
        .drop("_copies")
    )
    counts_by_time_df = (
        salted_join(
            df,
            materialize_if_large(duplicate_keys_df),
            keys,
            "left_semi",
            null_safe=True,
        )
        .groupBy(*quote_identifiers(df.columns))
        .agg(expr("count(*) AS _copies"))
        .groupBy(
            *key_columns, expr(f"{watermark_time_expr(df, watermark)} AS changed_at")
        )
        .agg(expr("sum(_copies) AS copies"), expr("count(*) AS variants"))
    )
    return (
        counts_by_time_df.groupBy(*key_columns)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(variants) AS distinct_rows"),
            expr("max(changed_at) AS latest_change"),
            expr(
                "coalesce(max_by(variants, changed_at), max(variants)) > 1 AS ambiguous"
            ),
        )
        .where("row_count > 1")
    )
