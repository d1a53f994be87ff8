"""Point-in-time queries and temporal joins on history tables.

A history is any DataFrame with ``effective_from`` (inclusive) and ``effective_to`` (exclusive). No operator builds
a per-key Cartesian product: cost scales with input plus output size, regardless of how many versions a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from tidemark.functions.names import quote_identifiers, listed, quote_identifier
from tidemark.functions.times import MICROS_PER_DAY, floor_div, instant, micros_between
from tidemark.operators.schema import with_derived_columns
from tidemark.operators.skew import fan_out, salted_join
from tidemark.operators.timeline import (
    Timeline,
    lead_value,
    last_non_null,
    position,
    running_sum,
)
from tidemark.scratch import materialize

_NON_EMPTY_INTERVAL = "effective_from < effective_to"


def valid_at(timestamp_expr: str) -> str:
    """Return a SQL predicate that matches versions valid at ``timestamp_expr``."""
    return f"(effective_from <= {timestamp_expr} AND {timestamp_expr} < effective_to)"


def _filter_joinable_versions(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return history_df.where(
        " AND ".join(
            [
                _NON_EMPTY_INTERVAL,
                *(f"{key} IS NOT NULL" for key in quote_identifiers(keys)),
            ]
        )
    )


def get_snapshots_as_of(
    history_df: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the non-deleted versions valid at each timestamp, with that timestamp in an ``as_of`` column."""
    valid_times_expr = f"filter(array({', '.join(map(instant, timestamps))}), moment -> {valid_at('moment')})"
    return history_df.where("NOT is_deleted").selectExpr(
        f"explode({valid_times_expr}) AS as_of", "*"
    )


def compute_daily_totals(
    history_df: DataFrame,
    start_date: date,
    end_date: date,
    group_column: str,
    amount_column: str,
) -> DataFrame:
    """Return the count (``live``) and sum (``total``) of versions active at midnight, per ``as_of_date`` and group.

    Instead of being exploded into one row per day, each version emits a positive delta on its first day and a
    negative delta after its last. Daily values are then forward-filled from the running sums.
    """
    num_days = (end_date - start_date).days + 1
    start_expr = instant(datetime.combine(start_date, time()))

    def ceil_day_offset(timestamp_expr: str) -> str:
        return f"CAST(least(greatest(-{floor_div(micros_between(timestamp_expr, start_expr), MICROS_PER_DAY)}, 0), {num_days}) AS INT)"

    intervals_df = history_df.where("NOT is_deleted").selectExpr(
        quote_identifier(group_column),
        f"coalesce({quote_identifier(amount_column)}, 0) AS _amount",
        f"{ceil_day_offset('effective_from')} AS _enters",
        f"{ceil_day_offset('effective_to')} AS _leaves",
    )
    deltas_expr = (
        "stack(2, _enters, 1, _amount, _leaves, -1, -_amount) AS (day, live, total)"
    )
    daily_deltas_df = (
        intervals_df.where("_enters < _leaves")
        .selectExpr(quote_identifier(group_column), deltas_expr)
        .groupBy(quote_identifier(group_column), "day")
        .agg(expr("sum(live) AS live"), expr("sum(total) AS total"))
    )
    # After aggregation, each group has at most one row per day of the report.
    window = Window.partitionBy(quote_identifier(group_column)).orderBy("day")
    running_totals_df = daily_deltas_df.select(
        quote_identifier(group_column),
        "day",
        lead("day").over(window).alias("next_day"),
        F.sum("live").over(window).alias("live"),
        F.sum("total").over(window).alias("total"),
    )
    dates_expr = f"explode(transform(sequence(day, next_day - 1), n -> date_add(DATE '{start_date}', n))) AS as_of_date"
    return running_totals_df.where("live > 0").selectExpr(
        dates_expr, quote_identifier(group_column), "live", "total"
    )


def as_of_join(
    facts_df: DataFrame, history_df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Left join each fact to the version of its key that was valid at ``time_column``, returning one row per fact.

    Intervals must not overlap within a key. Facts and versions are unioned and sorted into one timeline, and the
    most recent version is forward-filled onto each fact.
    """
    value_columns = [
        name
        for name in history_df.columns
        if name not in (*keys, "effective_from", "effective_to")
    ]
    versions_df = _filter_joinable_versions(history_df, keys).selectExpr(
        *quote_identifiers(keys),
        "effective_from AS _at",
        f"struct(effective_to, {listed(value_columns)}) AS _version",
    )
    # Versions have a null _turn, so they sort before facts at the same timestamp. _turn also lets tied facts be sliced.
    fact_events_df = facts_df.selectExpr(
        "*",
        f"{quote_identifier(time_column)} AS _at",
        f"hash({listed(facts_df.columns)}) AS _turn",
    )
    events_df = materialize(
        fact_events_df.unionByName(versions_df, allowMissingColumns=True)
    )
    matched_df = (
        Timeline.of(events_df, keys, ["_at", "_turn"])
        .measure(_seen=last_non_null("_version"))
        .rows
    )
    return matched_df.where("_turn IS NOT NULL").selectExpr(
        *quote_identifiers(facts_df.columns),
        *[
            f"IF(_at < _seen.effective_to, _seen.{name}, NULL) AS {name}"
            for name in quote_identifiers(value_columns)
        ],
    )


def _explode_levels_expr(value_expr: str) -> str:
    return f"explode(sequence(0, length(bin({value_expr})) - 1)) AS _level"


def resolve_overlaps(
    history_df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return non-overlapping intervals per key, resolving overlaps to the row that sorts first by ``value_columns``.

    This works like a segment tree. Each key's interval endpoints are numbered in time order, splitting its timeline
    into segments. An interval covers a range of segments, which decomposes into at most two aligned blocks per power
    of two. Each block stores its minimum, and each segment looks up the one block per level that contains it.
    """
    key_columns = quote_identifiers(keys)
    bound_columns = ["effective_from", "effective_to"]
    endpoints_df = _filter_joinable_versions(history_df, keys).selectExpr(
        *key_columns,
        f"struct({listed([*value_columns, *bound_columns])}) AS _claim",
        f"explode(array({listed(bound_columns)})) AS _at",
    )
    timeline = Timeline.of(materialize(endpoints_df), keys, ["_at", "_claim"]).measure(
        _step=position(), _until=lead_value("_at")
    )
    numbered_df = materialize(timeline.rows)

    block_start = "shiftright(_first - 1, _level) + 1"
    block_end = "shiftright(_end, _level)"
    edge_blocks_expr = f"array_compact(array(IF(({block_start}) % 2 = 1, {block_start}, NULL), IF({block_end} % 2 = 1, {block_end} - 1, NULL)))"
    blocks_df = (
        numbered_df.groupBy(*key_columns, "_claim")
        .agg(expr("min(_step) AS _first"), expr("max(_step) AS _end"))
        .selectExpr("*", _explode_levels_expr("_end - _first"))
        .where(f"{block_start} < {block_end}")
        .selectExpr(
            *key_columns, "_level", "_claim", f"explode({edge_blocks_expr}) AS _block"
        )
        .groupBy(*key_columns, "_level", "_block")
        .agg(expr("min(_claim) AS _claim"))
    )
    segments_df = (
        numbered_df.where("_at < _until")
        .selectExpr(
            *key_columns, "_at", "_until", "_step", _explode_levels_expr("_step")
        )
        .selectExpr("*", "shiftright(_step, _level) AS _block")
    )
    candidates_df = salted_join(segments_df, blocks_df, [*keys, "_level", "_block"])
    return (
        candidates_df.groupBy(*key_columns, "_at", "_until")
        .agg(expr("min(_claim) AS _claim"))
        .selectExpr(
            *key_columns,
            *[f"_claim.{name} AS {name}" for name in quote_identifiers(value_columns)],
            "_at AS effective_from",
            "_until AS effective_to",
        )
    )


def interval_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join left and right versions that share a key and have overlapping intervals.

    Each output row has the intersection as its interval, plus the remaining columns of both sides, whose names must
    differ. Right intervals must not overlap within a key. They are numbered on a timeline shared with the left
    endpoints, which gives each left version a range of right version numbers and reduces the rest to an equi-join.
    """
    left_df = _filter_joinable_versions(left_df, keys)
    right_df = _filter_joinable_versions(right_df, keys).withColumnsRenamed(
        {"effective_from": "_right_from", "effective_to": "_right_to"}
    )
    # Events with the same timestamp are ordered: left end (0), right start (1), left start (2).
    right_starts_df = right_df.selectExpr("*", "_right_from AS _at", "1 AS _event")
    left_endpoints_df = left_df.selectExpr(
        "*",
        "hash(*) AS _turn",
        "stack(2, effective_to, 0, effective_from, 2) AS (_at, _event)",
    )
    events_df = materialize(
        right_starts_df.unionByName(left_endpoints_df, allowMissingColumns=True)
    )
    timeline = Timeline.of(events_df, keys, ["_at", "_event", "_turn"])
    numbered_df = materialize(
        timeline.measure(_number=running_sum("IF(_event = 1, 1, 0)")).rows
    )

    left_ranges_df = (
        numbered_df.where("_event != 1")
        .groupBy(*quote_identifiers(left_df.columns))
        .agg(expr("greatest(min(_number), 1) AS _first"), expr("max(_number) AS _last"))
    )
    right_versions_df = numbered_df.where("_event = 1").select(
        *quote_identifiers(right_df.columns), "_number"
    )
    joined_df = salted_join(
        fan_out(left_ranges_df, "_first", "_last", "_number"),
        right_versions_df,
        [*keys, "_number"],
        like=numbered_df,
    )
    intersections_df = with_derived_columns(
        joined_df,
        effective_from="greatest(effective_from, _right_from)",
        effective_to="least(effective_to, _right_to)",
    )
    return intersections_df.where(_NON_EMPTY_INTERVAL).drop(
        "_first", "_last", "_number", "_right_from", "_right_to"
    )
