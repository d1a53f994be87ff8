"""Feed monitoring: volume, redeliveries and malformed payloads per table and time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.payload import payload_fields
from tidemark.functions.times import floor_time
from tidemark.scratch import materialize
from tidemark.sinks.layout import DailyLayout, upsert
from tidemark.sinks.table import ProgressMarker, StoredTable
from tidemark.streaming.runner import start_foreach_batch

WINDOW_KEY = ("window_start", "source_schema", "source_table")
_COUNT_COLUMNS = ("deliveries", "records", "malformed_records", "payload_bytes")
# Count distinct records in blocks of 2**10 consecutive IDs to bound the size of each set in the streaming state.
_BLOCK_BITS = 10


def monitor_feed(
    feed_df: DataFrame,
    metrics_table: StoredTable,
    blocks_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
    window: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Maintain exact counts per ``fetched_at`` window and source table in ``metrics_table``, including all late data.

    The streaming aggregation also groups by record ID block, which spreads a high-volume window across many tasks.
    Changed blocks are upserted into ``blocks_table``, and only the affected daily partitions are re-aggregated.
    """
    block_metrics_df = (
        feed_df.selectExpr(
            f"{floor_time('fetched_at', window // timedelta(microseconds=1))} AS window_start",
            "source_schema",
            "source_table",
            f"shiftright(record_id, {_BLOCK_BITS}) AS block",
            "record_id",
            f"{payload_fields('payload')} IS NULL AS malformed",
            "coalesce(octet_length(payload), 0) AS bytes",
        )
        .groupBy(*WINDOW_KEY, "block")
        .agg(
            expr("count(*) AS deliveries"),
            expr("size(collect_set(record_id)) AS records"),
            expr(
                "size(collect_set(IF(malformed, record_id, NULL))) AS malformed_records"
            ),
            expr("sum(bytes) AS payload_bytes"),
        )
    )

    layout = DailyLayout("window_start")
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS]

    def process_batch(batch_df: DataFrame, _: ProgressMarker) -> None:
        changed_df = materialize(batch_df)
        upsert(blocks_table, changed_df, [*WINDOW_KEY, "block"], layout=layout)
        partitions = layout.holding(blocks_table, changed_df)
        metrics_table.overwrite(
            partitions,
            layout.place(
                metrics_table,
                blocks_table.read(partitions).groupBy(*WINDOW_KEY).agg(*sum_exprs),
            ),
        )

    return start_foreach_batch(
        block_metrics_df, process_batch, checkpoint, interval, "update"
    )
