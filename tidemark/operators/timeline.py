"""Ordered window functions that stay parallel when the partition key is skewed or absent.

A window partitioned by key sorts each key in a single task. ``Timeline`` splits hot keys into slices of consecutive
rows and evaluates the window per slice. Each slice is also aggregated into one summary row. A second window over
the summaries computes each slice's carry (the contribution of earlier and later slices), which is broadcast joined
back. Without hot keys all of this is skipped, and the plan is one shuffle, one sort and a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rand,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tidemark.functions.names import quote_identifiers, listed, quote_identifier
from tidemark.operators.skew import HotKeys, find_hot_keys, key_hash, sample_slices
from tidemark.runtime import repartition_by_range
from tidemark.scratch import materialize

_SLICE = "_slice"
_TIE_BREAK = "_tie_break"
_FULL_PRECISION = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Measure:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        within: evaluates the function within a single slice.
        summary: aggregates a whole slice into one value, given the rows' sort key.
        carry: computes the contribution of the other slices, as a window function over the summaries.
        merge: combines ``within`` and ``carry`` into the result. The carry is null if there are no other slices.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(expr: str) -> Measure:
    """Compute the running sum of a non-null expression per key, including the current row."""
    return Measure(
        within=lambda window: F.sum(F.expr(expr)).over(_running_frame(window)),
        summary=lambda _: F.sum(F.expr(expr)),
        carry=lambda summary, window: F.sum(summary).over(_before(window)),
        merge=lambda within, carry: within + coalesce(carry, lit(0)),
    )


def position() -> Measure:
    """Compute the 1-based row number within each key."""
    return running_sum("1L")


def row_count() -> Measure:
    """Compute the total row count per key."""
    return Measure(
        within=lambda window: count("*").over(_unbounded_frame(window)),
        summary=lambda _: count("*"),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        merge=lambda within, carry: coalesce(carry, within),
    )


def running_min(expr: str) -> Measure:
    """Compute the running minimum per key, including the current row."""
    return Measure(
        within=lambda window: F.min(F.expr(expr)).over(_running_frame(window)),
        summary=lambda _: F.min(F.expr(expr)),
        carry=lambda summary, window: F.min(summary).over(_before(window)),
        merge=least,
    )


def running_max(expr: str) -> Measure:
    """Compute the running maximum per key, including the current row."""
    return Measure(
        within=lambda window: F.max(F.expr(expr)).over(_running_frame(window)),
        summary=lambda _: F.max(F.expr(expr)),
        carry=lambda summary, window: F.max(summary).over(_before(window)),
        merge=greatest,
    )


def last_non_null(expr: str) -> Measure:
    """Forward-fill the most recent non-null value, up to and including the current row."""
    return Measure(
        within=lambda window: last(F.expr(expr), ignorenulls=True).over(
            _running_frame(window)
        ),
        summary=lambda sort_key: max_by(
            F.expr(expr), when(F.expr(expr).isNotNull(), sort_key)
        ),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _before(window)
        ),
    )


def lag_value(expr: str) -> Measure:
    """Evaluate a non-null expression on the previous row (null for a key's first). Wrap nullable values in a struct."""
    return Measure(
        within=lambda window: lag(F.expr(expr)).over(window),
        summary=lambda sort_key: max_by(F.expr(expr), sort_key),
        carry=lambda summary, window: lag(summary).over(window),
    )


def lead_value(expr: str) -> Measure:
    """Evaluate a non-null expression on the next row (null for a key's last). Wrap nullable values in a struct."""
    return Measure(
        within=lambda window: lead(F.expr(expr)).over(window),
        summary=lambda sort_key: min_by(F.expr(expr), sort_key),
        carry=lambda summary, window: lead(summary).over(window),
    )


def final(expr: str) -> Measure:
    """Evaluate a non-null expression on the last row of each key."""
    return Measure(
        within=lambda window: last(F.expr(expr)).over(_unbounded_frame(window)),
        summary=lambda sort_key: max_by(F.expr(expr), sort_key),
        carry=lambda summary, window: last(summary).over(_unbounded_frame(window)),
        merge=lambda within, carry: coalesce(carry, within),
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> tuple[Column, bool]:
    """Return the slice ID column, and whether rows with the same sort key fill an entire slice.

    Boundaries are taken from a sorted sample and embedded as a literal, so recomputed partitions get the same slices.
    The sample has about ``SAMPLES_PER_SLICE`` rows for each of at most ``MAX_SLICES`` slices.
    """
    sort_key_expr = f"struct({listed([*keys, *order_by])})"
    is_hot = hot_keys.test(quote_identifiers(keys))
    sample_df, samples_per_slice = sample_slices(df.where(is_hot), hot_keys.slice_rows)
    samples_by_key = sample_df.groupBy(
        F.expr(key_hash(quote_identifiers(keys))).alias("_key")
    )
    boundaries_expr = f"filter(sort_array(collect_list({sort_key_expr})), (point, place) -> (place + 1) % {samples_per_slice} = 0)"
    boundaries_df = samples_by_key.agg(
        F.expr(boundaries_expr).alias("cuts")
    ).selectExpr("explode(cuts) AS cut")
    json_boundaries = [
        row[0]
        for row in boundaries_df.select(to_json("cut", _FULL_PRECISION)).collect()
    ]

    array_type = ArrayType(boundaries_df.schema["cut"].dataType)
    sorted_boundaries = sort_array(
        from_json(lit(f"[{','.join(json_boundaries)}]"), array_type, _FULL_PRECISION)
    )
    search_steps = lit(
        [1 << bit for bit in range(len(json_boundaries).bit_length(), -1, -1)]
    )

    def count_boundaries_before(sort_key: Column) -> Column:
        return aggregate(
            search_steps,
            lit(0),
            lambda acc, step: when(
                get(sorted_boundaries, acc + step - 1) < sort_key, acc + step
            ).otherwise(acc),
        )

    # Wrap the sort key in an array so it is built once per row instead of at every binary search step.
    slice_id = F.transform(F.expr(f"array({sort_key_expr})"), count_boundaries_before)[
        0
    ]
    return when(F.expr(is_hot), slice_id).otherwise(0), len(set(json_boundaries)) < len(
        json_boundaries
    )


@dataclass(frozen=True)
class Timeline:
    """Rows sorted by ``order`` (ascending, nulls first) within each key. Create one with ``Timeline.of``.

    Chained operations share one shuffle and one sort. Rows with the same sort key must be interchangeable for the
    measures being computed.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        merge_ties: Callable[[DataFrame], DataFrame] | None = None,
        like: DataFrame | None = None,
    ) -> Timeline:
        """Create a timeline from ``df``, which is sampled and should therefore be a scan or a materialized table.

        ``like`` is a DataFrame with the same keys that is cheaper to read.

        Rows with the same sort key cannot be split across slices. If there are too many, ``merge_ties`` reduces them
        before the shuffle. Without it they get a random tiebreaker, which is materialized to keep later reads stable.
        """
        hot_keys = find_hot_keys(df if like is None else like, keys)
        if hot_keys is None:
            return cls(df, tuple(keys), tuple(order_by))
        # The last sort column is only a tiebreaker and may be expensive to read, so try slicing without it first.
        slice_id, has_many_ties = _assign_slices(
            df, keys, order_by[:-1] or order_by, hot_keys
        )
        if has_many_ties and len(order_by) > 1:
            slice_id, has_many_ties = _assign_slices(df, keys, order_by, hot_keys)
        if has_many_ties and merge_ties:
            df = merge_ties(df)
        elif has_many_ties:
            df = materialize(df.withColumn(_TIE_BREAK, rand()))
            order_by = [*order_by, _TIE_BREAK]
            slice_id, _ = _assign_slices(df, keys, order_by, hot_keys)
        return cls(
            df.withColumn(_SLICE, slice_id), tuple(keys), tuple(order_by), hot_keys
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all measures computed so far."""
        return self.sliced.drop(_SLICE, _TIE_BREAK)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply ``func`` to filter rows or add columns. It must leave the key and sort columns unchanged."""
        return replace(self, sliced=func(self.sliced))

    def shuffled(self) -> Timeline:
        """Apply the timeline's single shuffle at this point, so columns added later are not shuffled."""
        if not self._partition:
            return self
        return self.transform(
            lambda df: df.repartition(*quote_identifiers(self._partition))
        )

    def in_key_ranges(self) -> Timeline:
        """Like ``shuffled``, but range partition so each task gets adjacent keys, or adjacent slices of a hot key."""
        if not self._partition:
            return self
        return self.transform(
            lambda df: repartition_by_range(df, quote_identifiers(self._partition))
        )

    def where(self, condition: str) -> Timeline:
        """Filter rows by ``condition``. Subsequent measures use only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def distinct_on(self, id_column: str, *tiebreakers: str) -> Timeline:
        """Deduplicate consecutive rows on the non-null ``id_column``, keeping the first by ``tiebreakers``."""
        is_first = (
            ~lag(id_column).over(self._window(*tiebreakers)).eqNullSafe(col(id_column))
        )
        return self.transform(
            lambda df: df.withColumn("_first", is_first).where("_first").drop("_first")
        )

    def measure(self, **measures: Measure) -> Timeline:
        """Add one column per measure."""
        window = self._window()
        windowed_df = self.sliced.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )
        if self.hot is None:
            return replace(self, sliced=windowed_df)

        carries_df = self._carries(measures)
        join_condition = " AND ".join(
            f"{quote_identifier(name)} <=> {quote_identifier('_of_' + name)}"
            for name in self._partition
        )
        merged_columns = {
            name: measure.merge(col(name), col(f"_carry_{name}"))
            for name, measure in measures.items()
        }
        # Safe to broadcast: there is one carry row per hot key slice, bounded by MAX_SLICES.
        joined_df = windowed_df.join(
            broadcast(carries_df), F.expr(join_condition), "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(merged_columns).drop(*carries_df.columns)
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, _SLICE] if self.hot else list(self.keys)

    def _window(self, *tiebreakers: str) -> WindowSpec:
        return Window.partitionBy(*quote_identifiers(self._partition)).orderBy(
            *quote_identifiers(self.order), *tiebreakers
        )

    def _carries(self, measures: dict[str, Measure]) -> DataFrame:
        sort_key = F.expr(f"struct({listed(self.order)})")
        summaries_df = (
            self.sliced.where(self.hot.test(quote_identifiers(self.keys)))
            .groupBy(*quote_identifiers(self._partition))
            .agg(
                *[
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        cross_slice_window = Window.partitionBy(*quote_identifiers(self.keys)).orderBy(
            _SLICE
        )
        return summaries_df.select(
            *[
                col(quote_identifier(name)).alias(f"_of_{name}")
                for name in self._partition
            ],
            *[
                measure.carry(col(name), cross_slice_window).alias(f"_carry_{name}")
                for name, measure in measures.items()
            ],
        )
