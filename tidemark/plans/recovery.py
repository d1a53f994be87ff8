"""Recover from lost watermarks, missed hard deletes, bad loads, replica drift and broken version chains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tidemark.config import DEFAULT_SOURCE_SYSTEM, SCD2
from tidemark.functions.names import quote_identifiers, listed
from tidemark.functions.times import format_timestamp, instant
from tidemark.model import DEFAULT_WATERMARK, TableSpec
from tidemark.operators.arrival import filter_watermark_candidates
from tidemark.operators.audit import find_broken_chains, rebuild_chains
from tidemark.operators.history import get_latest_landed_rows
from tidemark.operators.reconcile import find_key_differences, compute_merge_actions
from tidemark.operators.schema import (
    conform_to_schema,
    conversion_exprs,
    with_derived_columns,
    add_load_columns,
)
from tidemark.operators.skew import salted_join
from tidemark.plans.history_tables import HistoryTables
from tidemark.runtime import union_by_table
from tidemark.scratch import materialize, materialize_if_large, scratch_scope
from tidemark.sinks.history_store import HistoryStore
from tidemark.sinks.layout import REMOVED_COLUMN, upsert
from tidemark.sinks.table import StoredTable
from tidemark.sinks.watermarks import WatermarkStore


def recover_watermarks(
    store: WatermarkStore, landing_tables: Mapping[str, tuple[DataFrame, TableSpec]]
) -> DataFrame:
    """Reset each table's watermark to its latest landed change time, and compare that with the stored watermark.

    The watermark is cleared for a table with no valid watermark candidates. Entries for unlisted tables are unchanged.
    """

    def recover_watermark(name: str) -> DataFrame:
        landing_df, spec = landing_tables[name]
        candidates_df = filter_watermark_candidates(landing_df, spec)
        stored_max = store.get(name)
        landed_max = candidates_df.selectExpr("max(changed_at)").first()[0]
        store.put(name, landed_max, spec.time_column)
        latest_df = candidates_df.where(
            f"changed_at = {instant(landed_max)} AND ingested_at >= {instant(landed_max)}"
        )
        return latest_df.selectExpr(
            f"{instant(landed_max)} AS landed_max",
            f"count(DISTINCT {listed([*spec.keys, 'changed_at'])}) AS keys_at_max",
            f"{instant(stored_max)} AS stored_max",
        )

    status_expr = """CASE WHEN stored_max < landed_max THEN 'behind' WHEN stored_max = landed_max THEN 'equal'
        WHEN stored_max > landed_max THEN 'ahead' ELSE 'unknown' END AS status"""
    return union_by_table(store.spark, landing_tables, recover_watermark).selectExpr(
        "*", status_expr
    )


def _get_landed_rows_for_keys(
    landing_df: DataFrame, keys_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the landed rows whose keys, after type conversion, match the distinct, typed keys in ``keys_df``."""
    key_exprs = {
        f"_key_{name}": expr
        for name, expr in conversion_exprs(landing_df.schema, spec.key_columns).items()
    }
    matched_df = salted_join(
        with_derived_columns(landing_df, **key_exprs),
        keys_df.toDF(*key_exprs),
        list(key_exprs),
        "left_semi",
        null_safe=True,
    )
    return materialize(matched_df.drop(*key_exprs))


def tombstone_hard_deletes(
    tables: HistoryTables,
    source_df: DataFrame,
    schema_name: str,
    run_time: datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> None:
    """Append a tombstone to landing for every active key missing from the source, and refresh the history.

    A tombstone is the key's latest row, flagged as deleted at ``run_time`` or one second after that row's change time,
    whichever is later. It is always the last version in the chain, which makes this operation idempotent.
    """
    spec = tables.spec
    if not (spec.keys and spec.watermark and spec.delete_flag):
        raise ValueError(
            "tombstones need a table with a key, a watermark column and a delete flag"
        )
    with scratch_scope(tables.warehouse.spark):
        tables.refresh()
        keys = quote_identifiers(spec.keys)
        landing_df = tables.landing.read()
        deleted_keys_df = (
            find_key_differences(source_df, tables.current.read(), spec.keys)
            .where("status = 'extra'")
            .select(*keys)
        )
        latest_df = get_latest_landed_rows(
            _get_landed_rows_for_keys(landing_df, materialize(deleted_keys_df), spec),
            spec,
        )
        deleted_at = (
            f"greatest({instant(run_time)}, effective_from + INTERVAL 1 SECOND)"
        )
        if isinstance(landing_df.schema[spec.watermark].dataType, StringType):
            deleted_at = format_timestamp(deleted_at)
        tombstones_df = with_derived_columns(
            latest_df, **{spec.watermark: deleted_at, spec.delete_flag: "true"}
        )
        batch_df = tombstones_df.select(*quote_identifiers(spec.columns.names))
        tables.load(
            add_load_columns(
                batch_df, source_system, schema_name, tables.name, SCD2, run_time
            )
        )


def roll_back_loads(
    tables: HistoryTables,
    start: datetime,
    end: datetime,
    source_name: str | None = None,
) -> None:
    """Delete the rows ingested in ``[start, end)`` from landing, and update the derived tables.

    Only the affected keys' version chains are rebuilt. Versions closed by the deleted rows are reopened, and versions
    also delivered outside the range are kept. The watermark for ``source_name`` (default: the table's name) is cleared
    first, so any valid rows are extracted again. An interrupted rollback is safe to retry; if its rows were already
    deleted from landing, the retry rebuilds the full history.
    """
    spec = tables.spec
    watermarks = tables.warehouse.watermarks
    name = source_name or tables.name
    if watermarks.get(name) is not None:
        watermarks.clear(name, spec.watermark or DEFAULT_WATERMARK)
    range_filter = f"ingested_at >= {instant(start)} AND ingested_at < {instant(end)}"
    with scratch_scope(tables.warehouse.spark):
        tables.refresh()
        removed_df = tables.landing.read().where(range_filter)
        if tables.landing.remove(range_filter) and spec.keys:
            affected_keys_df = materialize(
                conform_to_schema(removed_df, spec.key_columns).distinct()
            )
            remaining_df = _get_landed_rows_for_keys(
                tables.landing.read(), affected_keys_df, spec
            )
            HistoryStore(tables.history, spec).rebuild_keys(
                affected_keys_df, remaining_df, tables.landing_mark
            )
        tables.refresh()


def repair_replica(
    replica: StoredTable, source_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Reconcile a current table with the source on ``columns`` in one atomic merge, and return each key's action."""
    actions_df = materialize(
        compute_merge_actions(source_df, replica.read(), spec, columns)
    )
    changes_df = actions_df.where("_action != 'keep'").selectExpr(
        "* EXCEPT (_action)", f"_action = 'delete' AS {REMOVED_COLUMN}"
    )
    upsert(replica, changes_df, spec.keys)
    return actions_df.selectExpr(*quote_identifiers(spec.keys), "_action AS action")


def repair_history(
    history_df: DataFrame,
    keys: Sequence[str],
    target: StoredTable,
    quarantine: StoredTable,
) -> DataFrame:
    """Write the history to ``target`` with broken chains rebuilt and valid ones unchanged, and return the rebuilt rows.

    Rows in a broken chain with a null ``effective_from`` cannot be ordered, so they are written to ``quarantine``.
    """
    broken_keys_df = materialize(
        find_broken_chains(history_df, keys).select(*quote_identifiers(keys))
    )
    broken_df, valid_df = (
        salted_join(history_df, broken_keys_df, keys, how, null_safe=True)
        for how in ("left_semi", "left_anti")
    )
    rebuilt_df = materialize_if_large(
        rebuild_chains(broken_df.where("effective_from IS NOT NULL"), keys)
    )
    quarantine.replace(broken_df.where("effective_from IS NULL"))
    target.replace(valid_df.unionByName(rebuilt_df.drop("old_version")))
    return rebuilt_df
