"""Tests that validation passes on a consistent replica and reports violations otherwise."""

from tests.support import MemorySource, day
from tidemark import Replica, ReplicationConfig

ROWS = [(1, "a", day(1)), (2, "b", day(2))]


def violations(replica):
    return {
        result.check_name: result.violations
        for result in replica.validate().results
        if not result.passed
    }


def test_detects_drift_missed_by_watermark(spark, warehouse):
    replica = Replica(MemorySource(spark).put("items", ROWS), warehouse)
    replica.replicate()
    assert violations(replica) == {}
    replica.source.put(
        "items", [(1, "edited", day(1)), (3, "undated", None), (4, "undated", None)]
    )
    assert violations(replica) == {
        "rows_items": 1,
        "keys_missing_items": 2,
        "keys_extra_items": 1,
        "column_values_items": 1,
    }


def test_string_timestamps_and_numeric_delete_flags_are_compared_by_value(
    spark, warehouse
):
    rows = [(1, "2025-01-02", 0), (2, "2025-01-02", 1)]
    schema = "id INT, updated_at STRING, is_deleted SMALLINT"
    replica = Replica(MemorySource(spark).put("items", rows, schema), warehouse)
    replica.replicate()
    assert violations(replica) == {}


def test_mirror_row_count_must_match_source(spark, warehouse):
    replica = Replica(
        MemorySource(spark).put("items", ROWS),
        warehouse,
        ReplicationConfig("gold_mirror"),
    )
    replica.replicate()
    replica.source.put("items", ROWS[:1])
    assert violations(replica) == {"rows_items": 1}


def test_missing_table_fails_only_its_own_check(spark, warehouse):
    replica = Replica(
        MemorySource(spark).put("items", ROWS).put("others", ROWS),
        warehouse,
        ReplicationConfig("cdc"),
    )
    replica.only("items").replicate()
    report = replica.validate()
    assert report.summary == "1 passed, 1 failed, 2 total"
    assert "there is no table" in report.results[1].detail
