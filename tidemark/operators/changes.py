"""Change detection between versions of a key, between two points in time, and between full snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from tidemark.functions.names import quote_identifiers, listed, quote_identifier
from tidemark.functions.times import instant, seconds_between
from tidemark.operators.skew import salted_join
from tidemark.operators.temporal import valid_at
from tidemark.operators.timeline import (
    Timeline,
    final,
    lead_value,
    position,
    lag_value,
    row_count,
)
from tidemark.scratch import materialize, materialize_if_large


def get_column_changes(versions: Timeline, columns: Sequence[str]) -> DataFrame:
    """Return one row per version and column that differs from the previous version, with both values as strings."""
    comparison_structs = [
        struct(
            lit(name).alias("column_name"),
            expr(f"CAST(_before.{quote_identifier(name)} AS STRING) AS old_value"),
            expr(f"CAST({quote_identifier(name)} AS STRING) AS new_value"),
        )
        for name in columns
    ]
    return (
        versions.measure(
            version=position(), _before=lag_value(f"struct({listed(columns)})")
        )
        .rows.where("_before IS NOT NULL")
        .select(
            *quote_identifiers(versions.keys),
            "version",
            "effective_from",
            inline(array(*comparison_structs)),
        )
        .where("old_value IS DISTINCT FROM new_value")
        .withColumnRenamed("effective_from", "changed_at")
    )


def get_value_runs(versions: Timeline, column: str) -> DataFrame:
    """Collapse consecutive versions with the same value in ``column`` into runs, numbered per key as ``step_no``.

    ``valid_until`` and ``next_value`` come from the next run and are null for the last run.
    """
    value_struct = f"struct({quote_identifier(column)} AS value)"
    with_previous = versions.measure(
        version=position(), _versions=row_count(), _before=lag_value(value_struct)
    )
    run_starts = with_previous.where(f"NOT (_before <=> {value_struct})")
    next_start = lead_value(
        f"struct(version, effective_from, {quote_identifier(column)} AS value)"
    )
    return run_starts.measure(step_no=position(), _next=next_start).rows.selectExpr(
        *quote_identifiers(versions.keys),
        "step_no",
        quote_identifier(column),
        "version AS first_version",
        "coalesce(_next.version, _versions + 1) - version AS versions",
        "effective_from AS valid_from",
        "_next.effective_from AS valid_until",
        "_next.value AS next_value",
    )


def summarize_transitions(versions: Timeline, column: str) -> DataFrame:
    """Summarize each value transition in ``column``: its count, distinct keys, and time spent in the prior value."""
    transitions_df = get_value_runs(versions, column).where("valid_until IS NOT NULL")
    return (
        transitions_df.selectExpr(
            f"struct({listed(versions.keys)}) AS key",
            f"{quote_identifier(column)} AS from_value",
            "next_value AS to_value",
            f"{seconds_between('valid_from', 'valid_until')} AS wait",
        )
        .groupBy("from_value", "to_value")
        .agg(
            expr("count(*) AS transitions"),
            expr("count(DISTINCT key) AS keys"),
            expr("CAST(sum(wait) AS DOUBLE) / count(*) AS mean_wait_seconds"),
            expr("CAST(max(wait) AS DOUBLE) AS max_wait_seconds"),
        )
    )


def find_soft_deletes(versions: Timeline, label_column: str) -> DataFrame:
    """Return each soft-delete event, with the key's ``last_live_label`` and its restore time, if any."""
    with_previous = versions.measure(
        version=position(),
        _before=lag_value(
            f"struct(is_deleted, {quote_identifier(label_column)} AS label)"
        ),
    )
    flag_changes = with_previous.where(
        "is_deleted != coalesce(_before.is_deleted, false)"
    )
    return (
        flag_changes.measure(
            restored_at=lead_value("effective_from"), _gone=final("is_deleted")
        )
        .rows.where("is_deleted")
        .selectExpr(
            *quote_identifiers(versions.keys),
            "version",
            "effective_from AS deleted_at",
            "_before.label AS last_live_label",
            "restored_at",
            "NOT _gone AS in_current",
        )
    )


def get_first_and_last_versions(
    versions: Timeline, columns: Sequence[str], constant: str
) -> DataFrame:
    """Return ``columns`` of the ``first`` and ``last`` version as structs, for each key with multiple versions.

    ``constant`` names a column that should be immutable per entity; ``reused`` flags the keys where it changed.
    """
    values_struct = f"struct({listed(columns)})"
    order_struct = f"struct({listed(versions.order)})"
    return (
        versions.rows.groupBy(*quote_identifiers(versions.keys))
        .agg(
            expr("count(*) AS versions"),
            expr(f"min_by({values_struct}, {order_struct}) AS first"),
            expr(f"max_by({values_struct}, {order_struct}) AS last"),
            expr(
                f"min({quote_identifier(constant)}) IS DISTINCT FROM max({quote_identifier(constant)}) AS reused"
            ),
        )
        .where("versions > 1")
    )


def find_bulk_inserts(
    history_df: DataFrame, keys: Sequence[str], at_least: int
) -> DataFrame:
    """Find timestamps at which ``at_least`` or more keys were first inserted, and summarize their current state."""
    key_stats_df = history_df.groupBy(*quote_identifiers(keys)).agg(
        expr("min(effective_from) AS inserted_at"),
        expr("count(*) AS versions"),
        expr("count_if(is_current) AS current_versions"),
        expr("bool_or(is_current AND NOT is_deleted) AS live"),
    )
    return (
        key_stats_df.groupBy("inserted_at")
        .agg(
            expr("count(*) AS keys"),
            expr("sum(current_versions) AS current_versions"),
            expr("count_if(versions = 1) AS never_changed"),
            expr("count_if(live) AS still_live"),
        )
        .where(f"keys >= {at_least}")
    )


_OPERATION = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS operation"


def get_net_changes(
    history_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the net inserts, updates and deletes between the state at ``start`` and the state at ``end``.

    Delete rows contain the old values. Changes reverted within the interval are omitted.
    """
    values_struct = f"struct({listed(columns)})"
    at_start = valid_at(instant(start))
    at_end = valid_at(instant(end))
    return (
        history_df.where(f"NOT is_deleted AND ({at_start} OR {at_end})")
        .groupBy(*quote_identifiers(keys))
        .agg(
            expr(f"max(IF({at_start}, {values_struct}, NULL)) AS old"),
            expr(f"max(IF({at_end}, {values_struct}, NULL)) AS new"),
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(*quote_identifiers(keys), _OPERATION, "coalesce(new, old) AS state")
        .select(*quote_identifiers(keys), "operation", "state.*")
    )


def diff_snapshots(
    snapshots_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Diff each full snapshot against the previous one, returning ``old`` and ``new`` values as structs.

    A snapshot is the set of rows sharing an ``ingested_at``; duplicate keys resolve to the greatest struct. Each row
    is emitted as new in its own snapshot and as old in the next, so a single aggregation compares all snapshots.
    """
    loads_df = materialize(snapshots_df.select("ingested_at").distinct())
    next_loads_df = materialize_if_large(
        Timeline.of(loads_df, [], ["ingested_at"])
        .measure(_next_load=lead_value("ingested_at"))
        .rows
    )
    states_df = snapshots_df.selectExpr(
        *quote_identifiers(keys), "ingested_at", f"struct({listed(columns)}) AS state"
    )
    stack_expr = (
        "stack(2, ingested_at, true, _next_load, false) AS (ingested_at, is_new)"
    )
    return (
        salted_join(states_df, next_loads_df, ["ingested_at"])
        .selectExpr(*quote_identifiers(keys), "state", stack_expr)
        .where("ingested_at IS NOT NULL")
        .groupBy("ingested_at", *quote_identifiers(keys))
        .agg(
            expr("max(IF(is_new, NULL, state)) AS old"),
            expr("max(IF(is_new, state, NULL)) AS new"),
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr("*", _OPERATION)
    )


def compare_current_versions(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the current versions in ``after_df`` to those in ``before_df``, added as the ``earlier`` struct."""
    earlier_df = before_df.where("is_current").selectExpr(
        *quote_identifiers(keys), "struct(*) AS earlier"
    )
    return after_df.where("is_current").join(earlier_df, list(keys), "left")


def classify_batch_outcomes(
    batch_df: DataFrame, before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify a batch's effect on each of its keys, with version counts and active status before and after."""
    batch_keys_df = batch_df.select(*quote_identifiers(keys)).distinct()
    outcome_expr = """CASE
        WHEN versions_after = versions_before THEN 'unchanged'
        WHEN versions_before = 0 THEN 'inserted'
        WHEN live_before AND NOT live_after THEN 'deleted'
        WHEN live_after AND NOT live_before THEN 'restored'
        WHEN same_last_version THEN 'backfilled'
        ELSE 'updated' END AS outcome"""
    return (
        batch_keys_df.join(
            compare_current_versions(before_df, after_df, keys), list(keys), "left"
        )
        .selectExpr(
            *quote_identifiers(keys),
            "coalesce(earlier.version, 0) AS versions_before",
            "coalesce(version, 0) AS versions_after",
            "coalesce(NOT earlier.is_deleted, false) AS live_before",
            "coalesce(NOT is_deleted, false) AS live_after",
            "earlier.row_hash = row_hash AS same_last_version",
        )
        .selectExpr("* EXCEPT (same_last_version)", outcome_expr)
    )
