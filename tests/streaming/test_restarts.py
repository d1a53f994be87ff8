"""Tests that streams recover from a mid-batch crash without data loss or duplicates."""

from collections.abc import Callable
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.feeds import record
from tests.support import (
    LANDED_ITEMS_SCHEMA,
    day,
    item,
    stop_before_publishing,
    collect_sorted_rows,
    values,
)
from tidemark import TableSpec
from tidemark.runtime import create_local_df
from tidemark.sinks.table import StoredTable
from tidemark.sources.json_records import FEED_SCHEMA
from tidemark.streaming.ingest import filter_redeliveries, ingest_feed
from tidemark.streaming.latest import (
    maintain_current_table,
    maintain_totals,
    mirror_latest_snapshot,
)
from tidemark.streaming.monitor import monitor_feed
from tidemark.streaming.runner import read_file_stream


@pytest.fixture
def checkpoint(warehouse):
    return warehouse.checkpoint("stream")


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Return a runner that streams two batches, crashes before a given table commits the second, and restarts."""

    def run(
        start_query: Callable,
        schema,
        first_batch: list,
        second_batch: list,
        failing_table: StoredTable,
    ) -> None:
        input_dir = str(tmp_path / "inbox")
        batch_dfs = [
            create_local_df(spark, rows, schema).coalesce(1)
            for rows in (first_batch, second_batch)
        ]

        def process_available_files() -> None:
            start_query(
                read_file_stream(spark, input_dir, batch_dfs[0].schema, max_files=1)
            ).awaitTermination()

        batch_dfs[0].write.parquet(f"{input_dir}/first")
        process_available_files()
        batch_dfs[1].write.parquet(f"{input_dir}/second")
        with stop_before_publishing(failing_table.path), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            process_available_files()
        process_available_files()

    return run


# The malformed payloads are synthetic test data.
EARLY_RECORDS = [record(2, '{"id": 1, "name": "new", "updated_at": 9}'), record(3, "{")]
LATE_RECORDS = [
    *EARLY_RECORDS,
    record(1, '{"id": 1, "name": "old", "updated_at": 5}'),
    record(4, None),
] * 2


def test_feed_monitor_recovers_from_crash(run_with_crash, warehouse, checkpoint):
    metrics_table = warehouse.output("metrics")

    def start_query(feed_df):
        return monitor_feed(
            feed_df, metrics_table, warehouse.output("blocks"), checkpoint
        )

    run_with_crash(start_query, FEED_SCHEMA, EARLY_RECORDS, LATE_RECORDS, metrics_table)
    counts = collect_sorted_rows(
        metrics_table.read(),
        "window_start",
        "deliveries",
        "records",
        "malformed_records",
    )
    assert counts == [
        (day(1), 2, 1, 0),
        (day(2), 3, 1, 0),
        (day(3), 3, 1, 1),
        (day(4), 2, 1, 1),
    ]


EARLY_ROWS = [item(1, "new", 5), item(2, "live", 1), item(3, "", 1)]
LATE_ROWS = [
    *EARLY_ROWS,
    item(1, "old", 2),
    item(2, "live", 3, "true"),
    item(3, None, 1),
    (4, "x", None, None, None),
]


def test_current_table_recovers_from_crash(run_with_crash, warehouse, checkpoint):
    current_table = warehouse.output("current")

    def start_query(stream_df):
        return maintain_current_table(
            stream_df, TableSpec.infer(stream_df.schema), current_table, checkpoint
        )

    run_with_crash(
        start_query, LANDED_ITEMS_SCHEMA, EARLY_ROWS, LATE_ROWS, current_table
    )
    assert collect_sorted_rows(current_table.read()) == [
        (1, "new", day(5)),
        (3, None, day(1)),
    ]


def test_redelivery_filter_recovers_from_crash(run_with_crash, warehouse, checkpoint):
    changes_table = warehouse.output("changes")

    def start_query(stream_df):
        return filter_redeliveries(
            stream_df, TableSpec.infer(stream_df.schema), changes_table, checkpoint
        )

    run_with_crash(
        start_query, LANDED_ITEMS_SCHEMA, EARLY_ROWS, LATE_ROWS, changes_table
    )
    emitted = collect_sorted_rows(changes_table.read(), "id", "changed_at")
    assert emitted == [(1, day(2)), (1, day(5)), (2, day(1)), (2, day(3)), (3, day(1))]


@pytest.mark.parametrize("killed_before", ["totals", "counted"])
def test_totals_recover_from_crash(
    run_with_crash, warehouse, checkpoint, killed_before
):
    totals_table = warehouse.output("totals")
    counted_table = warehouse.output("counted")

    def start_query(stream_df):
        return maintain_totals(
            stream_df,
            TableSpec.infer(stream_df.schema),
            ["status"],
            "price",
            totals_table,
            counted_table,
            checkpoint,
        )

    first_batch = [
        (1, "open", Decimal(5), day(1)),
        (2, None, Decimal(7), day(1)),
        (3, None, None, day(1)),
    ]
    second_batch = [
        (1, "paid", Decimal(6), day(2)),
        (2, "stale", Decimal(1), day(0)),
        (3, "paid", Decimal(2), day(2)),
    ]
    schema = "id INT, status STRING, price DECIMAL(9, 2), updated_at TIMESTAMP_NTZ"
    run_with_crash(
        start_query, schema, first_batch, second_batch, warehouse.output(killed_before)
    )
    assert collect_sorted_rows(totals_table.read()) == [(None, 1, 7), ("paid", 2, 8)]


@pytest.mark.parametrize(("second_load", "mirrored"), [(5, [2, 4, 4]), (6, [4, 4])])
def test_snapshot_mirror_recovers_from_crash(
    run_with_crash, warehouse, checkpoint, second_load, mirrored
):
    mirror_table = warehouse.landing("stock")

    def start_query(stream_df):
        return mirror_latest_snapshot(stream_df, mirror_table, checkpoint)

    first_batch = [(1, day(4)), (2, day(5))]
    second_batch = [(3, day(4)), (4, day(second_load)), (4, day(second_load))]
    run_with_crash(
        start_query,
        "id INT, ingested_at TIMESTAMP_NTZ",
        first_batch,
        second_batch,
        mirror_table,
    )
    assert values(mirror_table.read(), "id") == mirrored
