"""Partitioning strategies for stored tables, designed so that a batch reads and rewrites only a few partitions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructType

from tidemark.functions.names import quote_identifiers, quote_identifier
from tidemark.operators.schema import with_derived_columns
from tidemark.operators.skew import key_hash, null_safe_join
from tidemark.runtime import RANGE_BYTES, estimate_input_bytes, get_setting
from tidemark.sinks.table import (
    FIRST_KEY,
    LAST_KEY,
    PARTITION_COLUMNS,
    PERIOD,
    ProgressMarker,
    Partition,
    StoredTable,
)

# Boolean column that marks a key for deletion in an upsert.
REMOVED_COLUMN = "_removed"
# At this limit, key ranges grow instead of being split, which bounds the literals and rows needed to describe them.
MAX_RANGES = 4_096
_QUANTILE_ACCURACY = 4 * MAX_RANGES
_ALL_KEYS = Partition()


def _partition_columns(df: DataFrame) -> list[str]:
    return [name for name in PARTITION_COLUMNS if name in df.columns]


def sort_within_partitions(
    df: DataFrame, sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Sort by the partition columns, then ``sort_columns``, so each task writes one sorted file per table partition."""
    return df.sortWithinPartitions(
        *_partition_columns(df), *quote_identifiers(sort_columns)
    )


def cluster_for_write(df: DataFrame, sort_columns: Sequence[str] = ()) -> DataFrame:
    """Rebalance on partition columns so each partition gets a few well-sized files, sorted by ``sort_columns``."""
    return sort_within_partitions(
        df.hint("rebalance", *_partition_columns(df)), sort_columns
    )


class PartitionLayout(ABC):
    """A partitioning strategy in which a row's key determines its partition."""

    @abstractmethod
    def holding(self, table: StoredTable, df: DataFrame) -> set[Partition]:
        """Return the table's partitions that may contain the keys in ``df``."""

    @abstractmethod
    def place(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Add partition columns to ``df`` and prepare it for writing to the table."""


@dataclass(frozen=True)
class DailyLayout(PartitionLayout):
    """Daily partitioning on a non-null timestamp column."""

    time: str

    @property
    def _day(self) -> str:
        return f"CAST(unix_date(CAST({quote_identifier(self.time)} AS DATE)) AS BIGINT)"

    def holding(self, table: StoredTable, df: DataFrame) -> set[Partition]:
        """Return the existing partitions for the days present in ``df``."""
        partitions = table.partitions()
        return partitions and partitions & {
            Partition(day) for (day,) in df.selectExpr(self._day).distinct().collect()
        }

    def place(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Add the day partition column to ``df`` and cluster it for writing."""
        return cluster_for_write(with_derived_columns(df, **{PERIOD: self._day}))


@dataclass(frozen=True)
class KeyRanges:
    """A division of the key space into half-open ranges, with ``starts`` as their lower bounds.

    A key is assigned by its first column if that is integral, so that new IDs fall into few ranges, and otherwise by its
    hash. Each partition records its own bounds, so a range can be split without rewriting existing data.
    """

    point: str
    starts: tuple[int, ...]

    @classmethod
    def of(
        cls, key_schema: StructType, partitions: Iterable[Partition] = ()
    ) -> KeyRanges:
        """Build ranges by splitting the key space at every boundary of the given partitions."""
        has_integral_key = len(key_schema) > 0 and isinstance(
            key_schema[0].dataType, IntegralType
        )
        range_key_expr = (
            f"coalesce({quote_identifier(key_schema[0].name)}, 0L)"
            if has_integral_key
            else key_hash(quote_identifiers(key_schema.names))
        )
        starts = {
            start
            for _, first, last in [_ALL_KEYS, *partitions]
            for start in (first, last + 1)
        }
        return cls(range_key_expr, tuple(sorted(starts))[:-1])

    @property
    def number(self) -> str:
        """A SQL expression that finds a row's range index by binary search over ``starts``."""
        if len(self.starts) == 1:
            return "0"
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.starts).bit_length()))
        )
        advance_condition = (
            f"get({_array_literal(self.starts)}, _found + _step) <= {self.point}"
        )
        return f"aggregate(array({steps}), 0, (_found, _step) -> IF({advance_condition}, _found + _step, _found))"

    def numbers_in(self, partition: Partition) -> range:
        """Return the indices of the ranges that a partition spans."""
        return range(
            bisect_right(self.starts, partition.first_key) - 1,
            bisect_right(self.starts, partition.last_key),
        )

    def holding(self, partitions: set[Partition], df: DataFrame) -> set[Partition]:
        """Return the partitions whose range covers a key in ``df``."""
        if len(self.starts) == 1:
            return partitions
        range_indices = {
            index for (index,) in df.selectExpr(self.number).distinct().collect()
        }
        return {
            partition
            for partition in partitions
            if not range_indices.isdisjoint(self.numbers_in(partition))
        }

    def split_for(self, df: DataFrame) -> KeyRanges:
        """Return these ranges, split at key quantiles wherever ``df`` would exceed the configured range size."""
        num_buckets = min(
            estimate_input_bytes(df) // get_setting(df.sparkSession, RANGE_BYTES),
            MAX_RANGES - len(self.starts),
        )
        if num_buckets < 3:
            return self
        probabilities = ", ".join(
            f"{bucket / num_buckets}D" for bucket in range(1, num_buckets)
        )
        quantiles_expr = f"percentile_approx({self.point}, array({probabilities}), {_QUANTILE_ACCURACY})"
        quantiles = df.coalesce(MAX_RANGES).selectExpr(quantiles_expr).first()[0] or []
        same_range_pairs = [
            pair
            for pair in pairwise(quantiles)
            if len({bisect_right(self.starts, quantile) for quantile in pair}) == 1
        ]
        return replace(
            self, starts=tuple(sorted(set(self.starts).union(*same_range_pairs)))
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the inclusive lower and upper bounds of each row's key range as partition columns."""
        upper_bounds = [*[start - 1 for start in self.starts[1:]], _ALL_KEYS.last_key]
        bound_exprs = {
            FIRST_KEY: f"{_array_literal(self.starts)}[{FIRST_KEY}]",
            LAST_KEY: f"{_array_literal(upper_bounds)}[{FIRST_KEY}]",
        }
        return with_derived_columns(
            with_derived_columns(df, **{FIRST_KEY: self.number}), **bound_exprs
        )


def _array_literal(values: Iterable[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


@dataclass(frozen=True)
class KeyRangeLayout(PartitionLayout):
    """Range partitioning on ``keys``. An oversized range is split the next time it is written."""

    keys: Sequence[str]

    def _ranges(self, table: StoredTable, df: DataFrame) -> KeyRanges:
        return KeyRanges.of(
            StructType([df.schema[key] for key in self.keys]), table.partitions()
        )

    def holding(self, table: StoredTable, df: DataFrame) -> set[Partition]:
        """Return the partitions whose range covers a key in ``df``."""
        return self._ranges(table, df).holding(table.partitions(), df)

    def place(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Add the key range partition columns to ``df``, and cluster it for writing if there are multiple ranges."""
        ranges = self._ranges(table, df).split_for(df)
        return (
            ranges.label(df)
            if len(ranges.starts) == 1
            else cluster_for_write(ranges.label(df), self.keys)
        )


def upsert(
    table: StoredTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    marker: ProgressMarker | None = None,
    layout: PartitionLayout | None = None,
) -> None:
    """Insert or update one row per key, or delete the key where ``REMOVED_COLUMN`` is true.

    Only the partitions containing these keys are read and rewritten; the default layout is by key range. ``changes_df``
    must match the table's column types. It is evaluated more than once, so it should be a scan or a materialized table.
    """
    if table.covers(marker):
        return
    layout = layout or KeyRangeLayout(keys)
    output_df = (
        changes_df.where(f"NOT {REMOVED_COLUMN}").drop(REMOVED_COLUMN)
        if REMOVED_COLUMN in changes_df.columns
        else changes_df
    )
    if affected_partitions := layout.holding(table, changes_df):
        output_df = null_safe_join(
            table.read(affected_partitions),
            changes_df.select(*quote_identifiers(keys)),
            keys,
            "left_anti",
        ).unionByName(output_df)
    table.overwrite(affected_partitions, layout.place(table, output_df), marker)
