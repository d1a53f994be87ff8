"""Helpers for running NumPy code inside Spark tasks on size-bounded slices of Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Sized to keep NumPy's temporary arrays in the CPU cache. A longer text is still processed without being split.
SLICE_BYTES = 512 * 1024
# Fixed per-row overhead, which bounds the number of empty rows in a slice.
_ROW_BYTES = 256


def add_package_to_worker_path() -> None:
    """Add this package to the Python workers' ``PYTHONPATH``, so a source checkout runs without being installed."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (root := str(Path(__file__).resolve().parents[2])) not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def sanitize_text(column_name: str = "text") -> Column:
    """Return the text column used by all operators, with null as an empty string and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Group consecutive items into slices. A slice may exceed ``limit``, but by less than the size of its last item."""
    starts = find_run_starts(offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def split_into_slices(values: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split a string, binary or list column into row slices of about ``limit`` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slices(length_func(values).fill_null(0).to_numpy() + _ROW_BYTES, limit)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but pack each list as raw bytes to avoid per-element processing in Spark."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def apply_to_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``column`` as an Arrow UDF.

    The UDF is marked nondeterministic only to stop the optimiser from inlining it into a filter and running it twice.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in split_into_slices(values, limit):
                yield func(values[row_slice])

    add_package_to_worker_path()
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten ``struct`` into top-level columns of ``df``, overwriting any with the same name."""
    tmp_col = "_" * (1 + max(map(len, df.columns)))
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches using ``mapInArrow``."""
    add_package_to_worker_path()
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    size_column: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, sizing slices by the length of the values in ``size_column``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_into_slices(batch[size_column]):
                yield from func(batch[row_slice])

    return map_batches(df, process_batches, schema)


def map_group_batches(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches that are sorted by the numeric column ``key`` and contain only complete groups.

    Each call handles many groups, avoiding per-group call overhead. The caller must ensure group sizes are bounded.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            last_group_start = int(find_run_starts(batch[key].to_numpy())[-1])
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield from func(batch[:last_group_start])
        for batch in pending:
            yield from func(batch)

    return map_batches(
        repartition_by_keys(df, key).sortWithinPartitions(key), process_batches, schema
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count, so AQE cannot coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
