"""Tests that recovery operations are correct and idempotent."""

from datetime import timedelta

import pytest

from tests.support import (
    ITEMS,
    LANDED_ITEMS_SCHEMA,
    Stopped,
    day,
    item,
    stop_before_publishing,
    collect_sorted_rows,
    values,
)
from tidemark import HistoryTables, TableSpec
from tidemark.model import OPEN_END_TIMESTAMP
from tidemark.operators.audit import find_broken_chains
from tidemark.plans.recovery import (
    tombstone_hard_deletes,
    recover_watermarks,
    repair_history,
    repair_replica,
)
from tidemark.runtime import create_local_df


def test_watermark_recovery_ignores_future_timestamps_and_preserves_other_tables(
    spark, warehouse
):
    store = warehouse.watermarks
    store.put("items", day(9))
    store.put("others", day(1))
    landing_df = create_local_df(
        spark,
        [item(1, "a", 5), item(2, "a", 5), item(3, "a", 400)],
        LANDED_ITEMS_SCHEMA,
    )
    comparison_df = recover_watermarks(
        store, {"items": (landing_df, TableSpec.infer(landing_df.schema))}
    )
    assert collect_sorted_rows(comparison_df) == [("items", day(5), 2, day(9), "ahead")]
    assert collect_sorted_rows(store.read(), "table_name", "max_value") == [
        ("items", day(5)),
        ("others", day(1)),
    ]


def test_hard_deleted_keys_are_tombstoned_once(spark, warehouse):
    tables = HistoryTables(warehouse, "items")
    rows = [
        item(1, "kept", 1),
        item(2, "gone", 1),
        item(3, "future", 50),
        item(4, "deleted", 1, "true"),
    ]
    tables.load(create_local_df(spark, rows, LANDED_ITEMS_SCHEMA))
    for _ in range(2):
        tombstone_hard_deletes(
            tables, create_local_df(spark, [(1, "kept", None)], ITEMS), "shop", day(10)
        )
    assert collect_sorted_rows(
        tables.history.read().where("version > 1"),
        "id",
        "name",
        "is_deleted",
        "effective_from",
    ) == [
        (2, "gone", True, day(10)),
        (3, "future", True, day(50) + timedelta(seconds=1)),
    ]
    assert values(tables.current.read(), "id") == [1]


def test_interrupted_merge_leaves_replica_intact_and_can_be_retried(spark, warehouse):
    replica_rows = [(1, "same", day(1)), (2, "stale", day(1)), (3, "gone", day(1))]
    expected = [(1, "same", day(1)), (2, "fresh", day(2)), (4, "new", None)]
    replica = warehouse.output("replica")
    source_df = create_local_df(spark, [*expected, (2, "older", day(0))], ITEMS)
    replica.replace(create_local_df(spark, replica_rows, ITEMS))

    def merge():
        return dict(
            collect_sorted_rows(
                repair_replica(
                    replica, source_df, TableSpec.infer(source_df.schema), ["name"]
                )
            )
        )

    with stop_before_publishing(replica.path), pytest.raises(Stopped):
        merge()
    assert collect_sorted_rows(replica.read()) == replica_rows
    assert merge() == {1: "keep", 2: "update", 3: "delete", 4: "insert"}
    assert collect_sorted_rows(replica.read()) == expected
    assert set(merge().values()) == {"keep"}


def test_repaired_history_passes_audit(spark, warehouse):
    valid_rows = [
        (1, day(1), day(2), False, 1),
        (1, day(2), OPEN_END_TIMESTAMP + timedelta(hours=5), True, 2),
    ]
    invalid_rows = [
        (2, day(1), day(9), True, 4),
        (2, day(1), None, True, 3),
        (2, day(3), day(4), None, None),
    ]
    schema = "id INT, effective_from TIMESTAMP_NTZ, effective_to TIMESTAMP_NTZ, is_current BOOLEAN, version BIGINT"
    history_df = create_local_df(
        spark, [*valid_rows, *invalid_rows, (2, None, None, True, 9)], schema
    )
    repaired = warehouse.output("repaired")
    quarantine = warehouse.output("set_aside")
    assert collect_sorted_rows(find_broken_chains(history_df, ["id"])) == [
        (2, 4, 3, False, False, False, False)
    ]

    repair_history(history_df, ["id"], repaired, quarantine)
    assert collect_sorted_rows(repaired.read()) == [
        *valid_rows,
        (2, day(1), day(3), False, 1),
        (2, day(3), OPEN_END_TIMESTAMP, True, 2),
    ]
    assert values(quarantine.read(), "version") == [9]
    assert find_broken_chains(repaired.read(), ["id"]).isEmpty()
