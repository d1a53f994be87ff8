"""Spark session helpers: tuning settings, size estimates, small control DataFrames and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# DataFrames derived from inputs below this size may be broadcast, and are recomputed rather than materialized.
SMALL_INPUT_BYTES = "spark.tidemark.smallInputBytes"
# Minimum rows per slice when splitting a hot key.
MIN_SLICE_ROWS = "spark.tidemark.minSliceRows"
# Maximum number of tables processed concurrently.
CONCURRENT_TABLES = "spark.tidemark.concurrentTables"
# A key range of a stored table is split once it has grown to a few times this size.
RANGE_BYTES = "spark.tidemark.rangeBytes"

_DEFAULTS = {
    SMALL_INPUT_BYTES: 5 * 1024**2,
    MIN_SLICE_ROWS: 200,
    CONCURRENT_TABLES: 10,
    RANGE_BYTES: 256 * 1024**2,
}
# The typical Parquet row group size limit, and the minimum input size that justifies a separate task.
_MAX_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 256 * 1024
# This many bytes on disk decompress to a few hundred MB of rows, which a task can still sort in memory.
_SORT_TASK_BYTES = 16 * 1024 * 1024
_MAX_SORT_TASKS = 32_768


def build_session(
    app_name: str = "tidemark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults; ``settings`` override them."""
    default_conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=default_conf | (settings or {}))
        .getOrCreate()
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a ``spark.tidemark`` setting, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from plan statistics, without a job. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    total_bytes = 0
    while leaves.hasNext():
        total_bytes += int(str(leaves.next().stats().sizeInBytes()))
    return total_bytes


def is_small(df: DataFrame) -> bool:
    """Return whether the estimated input size of ``df`` is below the small-input threshold."""
    return estimate_input_bytes(df) < get_setting(df.sparkSession, SMALL_INPUT_BYTES)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work if it would otherwise leave most cores idle.

    A Parquet row group is read by one task, so a single-file extract may use only one or two cores.
    Inputs that have enough bytes, files or row groups are returned unchanged.
    """
    input_bytes = estimate_input_bytes(df)
    target_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // _MIN_TASK_BYTES
    )
    min_tasks = target_tasks // 2
    if (
        input_bytes // _MAX_ROW_GROUP_BYTES >= min_tasks
        or not 0 < len(df.inputFiles()) < min_tasks
    ):
        return df
    nonempty_partitions = (
        1
        if is_small(df)
        else len(df.select(spark_partition_id()).distinct().take(min_tasks))
    )
    return df if nonempty_partitions >= min_tasks else df.repartition(target_tasks)


def repartition_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by the quoted ``columns``. Spark samples the input, so it should be a plain scan.

    A window over these columns and a write by key range can both follow without another shuffle. Large file inputs get
    more partitions than ``spark.sql.shuffle.partitions``, so that sorting them does not spill.
    """
    num_partitions = min(estimate_input_bytes(df) // _SORT_TASK_BYTES, _MAX_SORT_TASKS)
    if (
        num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        and df.inputFiles()
    ):
        return df.repartitionByRange(num_partitions, *columns)
    return df.repartitionByRange(*columns)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame, such as one status per table. Spark knows its size and needs no workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns. A balanced tree keeps planning fast even for thousands."""
    parts = list(dfs)
    if not parts:
        raise ValueError("there are no tables to work on")
    mid = len(parts) // 2
    return (
        union_all(parts[:mid]).unionByName(union_all(parts[mid:])) if mid else parts[0]
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, without a join."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return union_df.selectExpr(*[f"max({name}) AS {name}" for name in union_df.columns])


def run_in_parallel[T, R](
    spark: SparkSession, task: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``task`` for every item as concurrent Spark jobs, so that many small tables still saturate the cluster."""
    with ThreadPoolExecutor(get_setting(spark, CONCURRENT_TABLES)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def union_by_table(
    spark: SparkSession, table_names: Collection[str], build: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``build`` for each table and union the results, with ``table_name`` as the first column."""
    dfs = run_in_parallel(spark, build, table_names)
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in zip(table_names, dfs)
    )


def describe_error(error: Exception) -> str:
    """Return a one-line summary of an exception for a status report."""
    lines = [line.strip() for line in str(error).splitlines() if line.strip()]
    return " ".join([f"{type(error).__name__}:", *lines[:2]])
