"""Append-only streams that route a multi-table feed to landing tables and deduplicate landed rows into a change stream.

Duplicates are detected no matter how late they arrive. Processed keys are tracked in a stored table rather than in
``dropDuplicates`` state, whose shuffle would cause skew by sending every duplicate of a row to the same task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.names import quote_identifiers, listed
from tidemark.model import TableSpec
from tidemark.operators.skew import null_safe_join
from tidemark.operators.versions import change_time_expr, landed_hash_expr
from tidemark.plans.routing import FeedRouter
from tidemark.scratch import materialize, materialize_if_large
from tidemark.sinks.layout import DailyLayout
from tidemark.sinks.table import ProgressMarker, StoredTable
from tidemark.streaming.runner import start_foreach_batch


def _filter_unseen_rows(
    seen_table: StoredTable, df: DataFrame, keys: Sequence[str], layout: DailyLayout
) -> DataFrame:
    """Return rows whose keys are not in ``seen_table``.

    Duplicates share a timestamp, so only the daily partitions present in the batch are scanned.
    """
    df = materialize(df)
    if not (partitions := layout.holding(seen_table, df)):
        return df
    columns = quote_identifiers(keys)
    duplicates_df = null_safe_join(
        seen_table.read(partitions).select(*columns),
        df.select(*columns),
        keys,
        "left_semi",
    )
    return null_safe_join(df, materialize_if_large(duplicates_df), keys, "left_anti")


def ingest_feed(
    feed_df: DataFrame,
    router: FeedRouter,
    checkpoint: str,
    interval: str | None = None,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Validate and route a feed stream, writing each ``record_id`` exactly once to exactly one table."""
    routed_table = router.warehouse.output("routed_records")
    layout = DailyLayout("fetched_at")

    def process_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        if not routed_table.covers(marker):
            included_df = batch_df.where(router.tables.admits_record())
            new_df = _filter_unseen_rows(
                routed_table,
                included_df.dropDuplicates(["record_id"]),
                ["record_id"],
                layout,
            )
            router.route(new_df, marker)
            # Write the routed IDs last: until they are committed, a retried batch treats the same records as new.
            routed_table.append(
                layout.place(routed_table, new_df.select("record_id", "fetched_at")),
                marker,
            )
        if router.isolate_failures:
            router.retry_failed_landings()
        if after_batch:
            after_batch()

    return start_foreach_batch(feed_df, process_batch, checkpoint, interval)


def filter_redeliveries(
    landed_df: DataFrame,
    spec: TableSpec,
    change_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate landed rows and append them to ``change_table``, adding ``row_hash`` and ``changed_at``.

    Rows without a change timestamp are dropped.
    """
    hashed_df = landed_df.selectExpr(
        "*",
        f"{landed_hash_expr(landed_df, spec)} AS row_hash",
        f"{change_time_expr(landed_df, spec)} AS changed_at",
    )
    dedup_keys = [*spec.keys, "row_hash"]
    layout = DailyLayout("changed_at")
    non_key_columns = [name for name in hashed_df.columns if name not in dedup_keys]

    def process_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        if change_table.covers(marker):
            return
        min_df = batch_df.groupBy(*quote_identifiers(dedup_keys)).agg(
            expr(f"min(struct({listed(non_key_columns)})) AS _least")
        )
        deduped_df = min_df.select("*", "_least.*").select(
            *quote_identifiers(batch_df.columns)
        )
        change_table.append(
            layout.place(
                change_table,
                _filter_unseen_rows(change_table, deduped_df, dedup_keys, layout),
            ),
            marker,
        )

    return start_foreach_batch(
        hashed_df.where("changed_at IS NOT NULL"), process_batch, checkpoint, interval
    )
