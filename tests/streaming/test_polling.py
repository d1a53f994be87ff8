"""Tests for continuous replication on a polling interval."""

from time import monotonic

from tests.support import MemorySource, day, collect_sorted_rows
from tidemark import FolderSource, HistoryTables, Replica, ReplicationConfig
from tidemark.streaming.polling import POLL_LOG, start_continuous_replication


def run_until(query, condition, timeout_seconds=120):
    deadline = monotonic() + timeout_seconds
    while not condition():
        assert not query.awaitTermination(0.1) and monotonic() < deadline


def test_new_table_is_replicated_within_target_lag(spark, warehouse):
    source = MemorySource(spark)
    poll_log = warehouse.output(POLL_LOG)
    query = Replica(source, warehouse).watch("500 milliseconds")
    try:
        run_until(query, lambda: poll_log.exists)
        source.put("items", [(1, "a", day(1))])
        run_until(query, lambda: not poll_log.read().isEmpty())
    finally:
        query.stop()
    assert collect_sorted_rows(HistoryTables(warehouse, "items").current.read()) == [
        (1, "a", day(1))
    ]
    assert collect_sorted_rows(
        poll_log.read().where("rows_loaded > 0"), "table_name", "within_target"
    ) == [("items", True)]


def test_unreachable_source_fails_poll_without_failing_query(
    spark, warehouse, tmp_path
):
    source = FolderSource(spark, str(tmp_path / "unmounted"), "shop")
    start_continuous_replication(
        source, warehouse, ReplicationConfig(), interval=None
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.output(POLL_LOG).read(), "poll_no", "table_name", "status"
    ) == [(1, "*", "failed")]
