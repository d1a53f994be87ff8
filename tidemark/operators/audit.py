"""Validate and rebuild the version chains of SCD2 history tables, including those written by other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.names import quote_identifiers, listed
from tidemark.functions.times import micros_between
from tidemark.model import OPEN_END_TIMESTAMP
from tidemark.operators.history import build_version_chain
from tidemark.operators.timeline import Timeline, lead_value, position
from tidemark.scratch import materialize

CHAIN_RULES = ("one_current", "sequential", "open_end", "no_gaps")

_STORED_ORDER = ("version", "effective_from", "effective_to")
_GAP_OR_OVERLAP_CONDITION = (
    "_next IS NOT NULL AND effective_to IS DISTINCT FROM _next.effective_from"
)


def _with_row_number_and_next(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``row_no`` and the ``_next`` row per key, ordered by stored version and validity interval, nulls last."""
    null_flags_df = history_df.selectExpr(
        *quote_identifiers(keys),
        "is_current",
        *_STORED_ORDER,
        *[f"{name} IS NULL AS _no_{name}" for name in _STORED_ORDER],
    )
    order_by = [column for name in _STORED_ORDER for column in (f"_no_{name}", name)]
    timeline = Timeline.of(null_flags_df, keys, order_by)
    return timeline.measure(
        row_no=position(), _next=lead_value("struct(version, effective_from)")
    ).rows


def find_broken_chains(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that violate a chain rule, with one boolean column per rule (true if it passes).

    A valid key has exactly one current row, versions numbered from 1 without gaps or duplicates, an open last
    interval, and intervals that each end where the next starts.
    """
    is_open = f"CAST(effective_to AS DATE) <=> DATE '{OPEN_END_TIMESTAMP.date()}'"
    return (
        _with_row_number_and_next(history_df, keys)
        .groupBy(*quote_identifiers(keys))
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(is_current) AS current_count"),
            expr("count_if(is_current) = 1 AS one_current"),
            expr("bool_and(version <=> row_no) AS sequential"),
            expr(f"bool_or(_next IS NULL AND {is_open}) AS open_end"),
            expr(f"NOT bool_or({_GAP_OR_OVERLAP_CONDITION}) AS no_gaps"),
        )
        .where(f"NOT ({' AND '.join(CHAIN_RULES)})")
    )


def find_chain_gaps(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each gap or overlap between consecutive validity intervals, with its size in microseconds."""
    gap_expr = micros_between("effective_to", "_next.effective_from")
    kind_expr = "CASE WHEN gap_micros > 0 THEN 'gap' WHEN gap_micros < 0 THEN 'overlap' ELSE 'unknown' END AS kind"
    return (
        _with_row_number_and_next(history_df, keys)
        .where(_GAP_OR_OVERLAP_CONDITION)
        .selectExpr(
            *quote_identifiers(keys),
            "row_no",
            "version",
            "_next.version AS next_version",
            f"{gap_expr} AS gap_micros",
        )
        .selectExpr("*", kind_expr)
    )


def rebuild_chains(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild version chains from ``effective_from``, keeping the stored version number as ``old_version``.

    ``effective_from`` must not be null. Rows that differ only in derived SCD2 columns are deduplicated.
    """
    content_columns = [
        name
        for name in history_df.columns
        if name not in ("effective_to", "is_current", "version")
    ]
    deduplicated_df = (
        history_df.groupBy(*quote_identifiers(content_columns))
        .agg(expr("min(version) AS old_version"))
        .selectExpr(
            "*",
            "old_version IS NULL AS _unnumbered",
            f"xxhash64(to_json(struct({listed(content_columns)}))) AS _tie",
        )
    )
    timeline = Timeline.of(
        materialize(deduplicated_df),
        keys,
        ["effective_from", "_unnumbered", "old_version", "_tie"],
    )
    return build_version_chain(timeline).rows.select(
        *quote_identifiers(history_df.columns), "old_version"
    )


def find_current_table_violations(
    history_df: DataFrame,
    current_df: DataFrame,
    keys: Sequence[str],
    earlier: DataFrame,
) -> DataFrame:
    """Find keys that are inconsistent across a history table, its current table and an ``earlier`` history snapshot.

    Every key in any of the three needs exactly one current version, so a deleted key must retain its history. The key
    must appear in the current table exactly once if that version is active, and not at all if it is deleted.
    """
    key_columns = quote_identifiers(keys)
    return (
        history_df.selectExpr(
            *key_columns, "is_current", "is_current AND NOT is_deleted AS live"
        )
        .unionByName(
            current_df.selectExpr(*key_columns, "true AS published"),
            allowMissingColumns=True,
        )
        .unionByName(
            earlier.where("is_current").select(*key_columns), allowMissingColumns=True
        )
        .groupBy(*key_columns)
        .agg(
            expr("count_if(is_current) AS current_versions"),
            expr("count_if(live) AS live_versions"),
            expr("count_if(published) AS current_rows"),
        )
        .where("current_versions != 1 OR live_versions != current_rows")
    )


def count_history_versions(history_df: DataFrame) -> DataFrame:
    """Return a single row of counts: total ``versions``, ``current_versions`` and ``historical_versions``."""
    return history_df.selectExpr(
        "count(*) AS versions",
        "count_if(is_current) AS current_versions",
        "count_if(NOT is_current) AS historical_versions",
    )
