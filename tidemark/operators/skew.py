"""Hot key detection and skew mitigation.

A single key, such as a house account or a constantly updated record, can hold a third of a table's rows. Adaptive
query execution (AQE) handles such skew only in a join of two plain shuffles, not in a window or next to an
aggregation. Hot keys are therefore detected by sampling the key columns and distributed explicitly. Sampling
affects only partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, row_number

from tidemark.functions.names import quote_identifiers, listed, quote_identifier
from tidemark.runtime import MIN_SLICE_ROWS, is_small, get_setting

# Maximum number of equal-sized logical slices per table. This bounds every sample, literal and broadcast here.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 32
# Hot key thresholds, as a fraction of a shuffle partition. Small inputs need more skew for mitigation to pay off.
_HOT_FROM, _HOT_FROM_IF_SMALL = 0.25, 1.25
_SAMPLE_SEED = 7
_SALT = "_salt"
_FAN_OUT_CHUNK = 4_096


@dataclass(frozen=True)
class HotKeys:
    """The keys of a DataFrame that have too many rows for a single task.

    Attributes:
        hashes: the ``key_hash`` of each hot key.
        slice_rows: the number of rows per slice.
        widest: the number of slices spanned by the largest key.
    """

    hashes: tuple[int, ...]
    slice_rows: int
    widest: int

    def test(self, key_exprs: Sequence[str]) -> str:
        """Return a SQL predicate that matches rows with a hot key."""
        return f"{key_hash(key_exprs)} IN ({', '.join(f'{value}L' for value in self.hashes)})"


def key_hash(key_exprs: Sequence[str]) -> str:
    """Return a SQL expression that hashes key columns of any number and type, or a constant if there are none."""
    return f"xxhash64({', '.join(key_exprs)})" if key_exprs else "0L"


def cast_keys_like(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return SQL expressions that cast key columns to their types in ``df``, so equal keys get equal hashes."""
    return [
        f"try_cast({quote_identifier(key)} AS {df.schema[key].dataType.simpleString()})"
        for key in keys
    ]


def sample_slices(df: DataFrame, rows_per_slice: int) -> tuple[DataFrame, int]:
    """Return a sample of ``df`` and the expected number of sampled rows per slice."""
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return (
        df.sample(samples_per_slice / rows_per_slice, _SAMPLE_SEED),
        samples_per_slice,
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys, if any. This eagerly reads the key columns of ``df``, so pass a scan or a materialized table."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    total_rows = df.count()
    num_slices = min(
        MAX_SLICES,
        _SLICES_PER_PARTITION * num_partitions,
        total_rows // get_setting(spark, MIN_SLICE_ROWS),
    )
    if num_slices < 2:
        return None
    if not keys:
        return HotKeys((0,), total_rows // num_slices, num_slices)

    sample_df, samples_per_slice = sample_slices(
        df.selectExpr(f"{key_hash(quote_identifiers(keys))} AS key"),
        total_rows // num_slices,
    )
    slice_counts_df = sample_df.groupBy("key").agg(
        expr(f"count(*) div {samples_per_slice} AS slices")
    )
    threshold = max(
        2,
        (_HOT_FROM_IF_SMALL if is_small(df) else _HOT_FROM)
        * num_slices
        / num_partitions,
    )
    hot_keys = (
        slice_counts_df.where(col("slices") >= threshold)
        .orderBy(desc("slices"))
        .limit(num_slices)
        .collect()
    )
    return (
        HotKeys(
            tuple(row.key for row in hot_keys),
            total_rows // num_slices,
            hot_keys[0].slices,
        )
        if hot_keys
        else None
    )


def salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of a many-to-one join and return both sides along with the join keys.

    Hot key rows in ``skewed_df`` are distributed across several salt values, and the matching ``lookup_df`` row is
    replicated for each. The salt depends on a row's values and partition but not on row order, so it is stable
    across task retries. ``like`` is a DataFrame with the same hot keys as ``skewed_df`` that is cheaper to read.
    """
    hot_keys = find_hot_keys(skewed_df if like is None else like, keys)
    if hot_keys is None:
        return skewed_df, lookup_df, list(keys)
    cast_key_exprs = cast_keys_like(skewed_df, keys)
    scalar_columns = [
        name for name, data_type in skewed_df.dtypes if "<" not in data_type
    ]
    salt_expr = f"CAST(pmod(xxhash64({listed(scalar_columns)}, spark_partition_id()), {hot_keys.widest}) AS INT)"
    return (
        skewed_df.selectExpr(
            "*",
            f"IF({hot_keys.test(quote_identifiers(keys))}, {salt_expr}, 0) AS {_SALT}",
        ),
        lookup_df.selectExpr(
            "*",
            f"explode(sequence(0, IF({hot_keys.test(cast_key_exprs)}, {hot_keys.widest - 1}, 0))) AS {_SALT}",
        ),
        [*keys, _SALT],
    )


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys``, preserving the column order of ``left_df``. With ``null_safe``, null keys match each other."""
    key_aliases = {key: f"_partner_{index}" for index, key in enumerate(keys)}
    conditions = [
        expr(f"{quote_identifier(key)} {'<=>' if null_safe else '='} {alias}")
        for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    ).drop(*key_aliases.values())


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two unskewed DataFrames using null-safe equality, broadcasting ``right_df`` if it is small."""
    return equi_join(
        left_df,
        broadcast(right_df) if is_small(right_df) else right_df,
        keys,
        how,
        null_safe=True,
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run a skew-tolerant inner, left, semi or anti join against a DataFrame with few rows per key.

    The result has the columns of ``skewed_df`` followed by the non-key columns of ``lookup_df``. If ``lookup_df`` is
    known to be small, it is broadcast to avoid shuffling ``skewed_df``; otherwise hot keys are salted.
    """
    if is_small(lookup_df):
        return equi_join(skewed_df, broadcast(lookup_df), keys, how, null_safe)
    return equi_join(
        *salt_hot_keys(skewed_df, lookup_df, keys, like), how, null_safe
    ).drop(_SALT)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark plans this filter as a window group limit before and after the shuffle. Each task emits at most one row
    per key, so hot keys are reduced map-side.
    """
    ranked_df = df.withColumn(
        "_rank",
        row_number().over(
            Window.partitionBy(*quote_identifiers(keys)).orderBy(*order_by)
        ),
    )
    return ranked_df.where("_rank = 1").drop("_rank")


def fan_out(df: DataFrame, start: str, end: str, output_column: str) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, dropping empty ranges.

    Long ranges are split into chunks and repartitioned first, so no single task has to expand a whole range.
    """
    chunks_df = df.where(f"{start} <= {end}").selectExpr(
        "*", f"explode(sequence({start}, {end}, {_FAN_OUT_CHUNK})) AS _chunk"
    )
    if not is_small(df):
        chunks_df = chunks_df.repartition(*quote_identifiers(chunks_df.columns))
    explode_expr = f"explode(sequence(_chunk, least(_chunk + {_FAN_OUT_CHUNK - 1}, {end}))) AS {output_column}"
    return chunks_df.selectExpr("*", explode_expr).drop("_chunk")
