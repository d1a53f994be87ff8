"""Initial load of tables too large for a single extract, using pagination or a resumable watermark-based backfill."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.times import instant, count_timestamps_before
from tidemark.operators.extract import (
    PAGE_ROWS,
    filter_changed_since,
    paginate,
    rows_through,
    watermark_time_expr,
)
from tidemark.plans.replicate import TableLoad
from tidemark.scratch import materialize, new_scratch_path
from tidemark.sinks.table import ProgressMarker

# Pages share partition directories: one per page would create a hundred million directories for a trillion rows.
_PAGES_PER_FOLDER = 100


def write_pages(
    df: DataFrame, order_by: Sequence[str], path: str, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Write full rows with ``row_no`` and ``page_no`` to a new directory and return the stored data."""
    paginated_df = paginate(df, order_by, page_rows).selectExpr(
        "*", f"page_no div {_PAGES_PER_FOLDER} AS page_folder"
    )
    paginated_df.sortWithinPartitions("page_folder", "row_no").write.partitionBy(
        "page_folder"
    ).parquet(path)
    return (
        df.sparkSession.read.schema(paginated_df.schema)
        .parquet(path)
        .drop("page_folder")
    )


def read_page(
    spark: SparkSession, path: str, page_no: int, schema: StructType | None = None
) -> DataFrame:
    """Read a single page. Only its partition is opened, and the sorted files let the scan skip other pages."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path}/page_folder={page_no // _PAGES_PER_FOLDER}").where(
        f"page_no = {page_no}"
    )


class BackfillStep(NamedTuple):
    """A completed backfill step, covering ``from_watermark`` (exclusive) to ``to_watermark`` (inclusive)."""

    from_watermark: datetime | None
    to_watermark: datetime
    rows_loaded: int


def backfill(load: TableLoad, steps: int) -> Iterator[BackfillStep]:
    """Load a table in at most ``steps`` appends of roughly equal size, yielding after each.

    Each step ends at a change timestamp and includes all rows with that timestamp, so ties never span steps. An
    interruption loses at most the step in progress: the next call resumes from the stored watermark and detects a
    step whose rows were committed without the watermark being updated.
    """
    watermark_column = load.config.watermark_column
    watermark = load.stored_watermark
    source_df = load.source.read_changed(load.table.name, watermark_column, None)
    ranges = list(
        pairwise(
            [
                watermark,
                *_find_step_boundaries(
                    materialize(rows_through(source_df, watermark_column)),
                    watermark,
                    steps,
                ),
            ]
        )
    )
    if load.source.reads_ranges:
        batches = (
            filter_changed_since(source_df, watermark_column, *bounds)
            for bounds in ranges
        )
    else:
        batches = _split_into_steps(
            filter_changed_since(source_df, watermark_column, watermark),
            watermark_column,
            [end for _, end in ranges],
        )
    for (start, end), batch_df in zip(ranges, batches):
        result = load.land(batch_df, mark=_step_mark(load, end))
        load.store_watermark(end)
        yield BackfillStep(start, end, result.rows)


def _find_step_boundaries(
    counts_df: DataFrame, watermark: datetime | None, steps: int
) -> Iterator[datetime]:
    """Yield the change timestamp at which each remaining step ends.

    Boundaries are fetched in one query. If ties push a step over its target size, later boundaries are recomputed.
    """
    loaded_rows_expr = (
        f"max(rows_through) FILTER (WHERE changed_at <= {instant(watermark)})"
    )
    total_rows, offset = counts_df.selectExpr(
        "coalesce(max(rows_through), 0)", f"coalesce({loaded_rows_expr}, 0)"
    ).first()
    step_size = ceil(total_rows / steps)
    while offset < total_rows:
        is_boundary = f"(rows_through - {offset}) div {step_size} > (rows_through - changes - {offset}) div {step_size}"
        boundaries_df = counts_df.where(
            f"rows_through > {offset} AND ({is_boundary} OR rows_through = {total_rows})"
        )
        for boundary in boundaries_df.orderBy("rows_through").take(steps):
            yield boundary.changed_at
            exceeds_step_size = boundary.rows_through > offset + step_size
            offset = boundary.rows_through
            if exceeds_step_size:
                break


def _split_into_steps(
    df: DataFrame, watermark_column: str, boundaries: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield one DataFrame per step, staging the rows so the source is scanned once rather than once per step."""
    spark = df.sparkSession
    timestamp_expr = watermark_time_expr(df, watermark_column)
    staging_path = new_scratch_path(spark, "backfill")
    df.selectExpr(
        "*", f"{count_timestamps_before(timestamp_expr, boundaries)} AS _step"
    ).write.partitionBy("_step").parquet(staging_path)
    for step in range(len(boundaries)):
        yield spark.read.schema(df.schema).parquet(f"{staging_path}/_step={step}")


def _step_mark(load: TableLoad, to_watermark: datetime) -> ProgressMarker:
    """Build a step's progress marker. Clearing the watermark starts a new series, so a new backfill reloads all rows."""
    reset_count = load.warehouse.watermarks.times_cleared(load.table.name)
    return ProgressMarker(
        f"backfill-{reset_count}",
        (to_watermark - datetime.min) // timedelta(microseconds=1),
    )
