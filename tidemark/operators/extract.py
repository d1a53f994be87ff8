"""Incremental extraction filters and pagination for source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import TimestampNTZType

from tidemark.functions.names import quote_identifiers, quote_identifier
from tidemark.functions.text import convert
from tidemark.functions.times import MICROS_PER_MILLISECOND, floor_time, instant
from tidemark.model import find_column
from tidemark.operators.skew import salted_join
from tidemark.operators.timeline import Timeline, position, running_sum
from tidemark.scratch import materialize

PAGE_ROWS = 10_000


def watermark_time_expr(df: DataFrame, watermark_column: str) -> str:
    """Return a SQL expression that converts the watermark column (typed, string or epoch millis) to a timestamp."""
    name = find_column(df.columns, watermark_column)
    if name is None:
        raise ValueError(f"the table has no watermark column {watermark_column}")
    return convert(quote_identifier(name), df.schema[name].dataType, TimestampNTZType())


def filter_changed_since(
    df: DataFrame,
    watermark_column: str,
    after: datetime | None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the rows changed in the interval ``(after, until]``. Rows with a null change time are always excluded."""
    change_time = watermark_time_expr(df, watermark_column)
    lower_bound = (
        f"{change_time} > {instant(after)}" if after else f"{change_time} IS NOT NULL"
    )
    return df.where(
        f"{lower_bound} AND {change_time} <= {instant(until)}" if until else lower_bound
    )


def classify_reread(
    reread_df: DataFrame,
    landing_df: DataFrame,
    keys: Sequence[str],
    watermark_column: str,
    stored_watermark: datetime | None,
    read_from: datetime | None,
) -> DataFrame:
    """Add ``_kind`` to source rows re-read starting at ``read_from``, which precedes ``stored_watermark``.

    A change is ``known`` if the landing table has its key and timestamp, at millisecond precision. Otherwise it is
    ``recovered`` if a strict watermark filter would have skipped it, or ``new`` if not.
    """
    landing_change_time = floor_time(
        watermark_time_expr(landing_df, watermark_column), MICROS_PER_MILLISECOND
    )
    existing_df = landing_df.selectExpr(
        *quote_identifiers(keys), f"{landing_change_time} AS _changed", "true AS _known"
    )
    if read_from:
        existing_df = existing_df.where(
            f"_changed >= {floor_time(instant(read_from), MICROS_PER_MILLISECOND)}"
        )
    change_time = watermark_time_expr(reread_df, watermark_column)
    candidates_df = reread_df.selectExpr(
        "*", f"{floor_time(change_time, MICROS_PER_MILLISECOND)} AS _changed"
    )
    kind_expr = f"CASE WHEN _known THEN 'known' WHEN {change_time} <= {instant(stored_watermark)} THEN 'recovered' ELSE 'new' END"
    joined_df = salted_join(
        candidates_df, existing_df.distinct(), [*keys, "_changed"], "left"
    )
    return joined_df.selectExpr(
        *quote_identifiers(reread_df.columns), f"{kind_expr} AS _kind"
    )


def paginate(
    df: DataFrame, order_by: Sequence[str], page_size: int = PAGE_ROWS
) -> DataFrame:
    """Add ``row_no`` (from 1, without gaps) and ``page_no`` (from 0) in the given order."""
    numbered_df = Timeline.of(df, [], order_by).measure(row_no=position()).rows
    return numbered_df.selectExpr("*", f"(row_no - 1) div {page_size} AS page_no")


def rows_through(df: DataFrame, watermark_column: str) -> DataFrame:
    """Return the row count (``changes``) and inclusive running total (``rows_through``) for each ``changed_at``."""
    change_times_df = df.selectExpr(
        f"{watermark_time_expr(df, watermark_column)} AS changed_at"
    ).where("changed_at IS NOT NULL")
    counts_df = materialize(
        change_times_df.groupBy("changed_at").agg(expr("count(*) AS changes"))
    )
    return (
        Timeline.of(counts_df, [], ["changed_at"])
        .measure(rows_through=running_sum("changes"))
        .rows
    )
