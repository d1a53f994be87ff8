"""Continuous replication scheduled by a Structured Streaming trigger, with one replication run per micro-batch."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import ReplicationConfig
from tidemark.functions.times import instant
from tidemark.plans.replicate import replicate
from tidemark.plans.report import FAILED, RunReport, TableStatus
from tidemark.runtime import describe_error
from tidemark.sinks.layout import DailyLayout
from tidemark.sinks.table import ProgressMarker
from tidemark.sinks.warehouse import Warehouse
from tidemark.sinks.watermarks import utc_now
from tidemark.sources.base import Source
from tidemark.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)

POLL_LOG = "poll_log"


def _poll_once(
    source: Source, warehouse: Warehouse, config: ReplicationConfig, polled_at: datetime
) -> RunReport:
    """Run replication once.

    A source-level error, such as failed table discovery, is reported under table ``*`` and does not stop the service.
    """
    try:
        return replicate(source, warehouse, config, polled_at)
    except Exception as error:
        logger.warning("the source could not be polled: %s", describe_error(error))
        return RunReport(
            warehouse.spark, [TableStatus("*", FAILED, message=describe_error(error))]
        )


def start_continuous_replication(
    source: Source,
    warehouse: Warehouse,
    config: ReplicationConfig,
    interval: str | None,
) -> StreamingQuery:
    """Rediscover and replicate the source's tables every ``interval``, or poll once and stop if it is ``None``.

    In history mode, each table is refreshed as soon as its own rows have landed. Every poll appends its statuses to
    the ``poll_log`` output table. Its ``within_target`` column records whether the oldest pending load, including any
    from before a restart, reached the current table within the target lag.
    """
    log_table = warehouse.output(POLL_LOG)

    def poll(_: DataFrame, marker: ProgressMarker) -> None:
        polled_at = utc_now()
        statuses_df = _poll_once(source, warehouse, config, polled_at).to_frame()
        log_entries_df = statuses_df.selectExpr(
            f"{marker.position + 1}L AS poll_no",
            f"{instant(polled_at)} AS polled_at",
            "*",
            f"refresh_seconds <= {config.target_lag.total_seconds()} AS within_target",
        )
        log_table.append(
            DailyLayout("polled_at").place(log_table, log_entries_df), marker
        )

    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(
        trigger_df, poll, warehouse.checkpoint("polling"), interval
    )
