"""Test change reports over version history against hand-computed results."""

import pytest

from tests.support import LANDED_ITEMS_SCHEMA, day, item, collect_sorted_rows
from tidemark import TableSpec, build_history
from tidemark.model import OPEN_END_TIMESTAMP
from tidemark.operators import changes
from tidemark.operators.audit import find_chain_gaps
from tidemark.operators.history import squash_versions, build_version_timeline
from tidemark.operators.temporal import compute_daily_totals
from tidemark.runtime import create_local_df
from tidemark.scratch import materialize

DAY_SECONDS = 86_400
# Key 1 changes from a to b, then reverts. Key 2 is deleted, restored and deleted again. Key 3 never changes.
ROWS = [
    *[
        item(1, name, change_day)
        for name, change_day in [("a", 0), ("a", 1), ("b", 3), ("a", 4)]
    ],
    *[
        item(2, "a", 0),
        item(2, "b", 1, "true"),
        item(2, None, 2),
        item(2, None, 5, "true"),
    ],
    item(3, "c", 2.5),
]


@pytest.fixture(scope="module")
def landed(spark):
    landing_df = create_local_df(spark, ROWS, LANDED_ITEMS_SCHEMA)
    return landing_df, TableSpec.infer(landing_df.schema)


@pytest.fixture(scope="module")
def versions(landed):
    return build_version_timeline(*landed)


@pytest.fixture(scope="module")
def history(landed):
    return materialize(build_history(*landed))


def test_column_changes(versions):
    actual = collect_sorted_rows(
        changes.get_column_changes(versions, ["name"]),
        "id",
        "version",
        "old_value",
        "new_value",
    )
    assert actual == [
        (1, 3, "a", "b"),
        (1, 4, "b", "a"),
        (2, 2, "a", "b"),
        (2, 3, "b", None),
    ]


def test_reverted_value_starts_new_run(versions):
    assert collect_sorted_rows(
        changes.get_value_runs(versions, "name").where("id = 1")
    ) == [
        (1, 1, "a", 1, 2, day(0), day(3), "b"),
        (1, 2, "b", 3, 1, day(3), day(4), "a"),
        (1, 3, "a", 4, 1, day(4), None, None),
    ]
    squashed_rows = collect_sorted_rows(
        squash_versions(versions, ["name"]).rows.where("id = 1"),
        "version",
        "name",
        "effective_to",
    )
    assert squashed_rows == [
        (1, "a", day(3)),
        (2, "b", day(4)),
        (3, "a", OPEN_END_TIMESTAMP),
    ]


def test_transition_duration_is_measured_from_run_start(versions):
    assert collect_sorted_rows(changes.summarize_transitions(versions, "name")) == [
        ("a", "b", 2, 2, 2 * DAY_SECONDS, 3 * DAY_SECONDS),
        ("b", None, 1, 1, DAY_SECONDS, DAY_SECONDS),
        ("b", "a", 1, 1, DAY_SECONDS, DAY_SECONDS),
    ]


def test_soft_deletes(versions):
    expected = [(2, 2, day(1), "a", day(2), False), (2, 4, day(5), None, None, False)]
    assert collect_sorted_rows(changes.find_soft_deletes(versions, "name")) == expected


def test_first_and_last_versions(versions):
    summary_df = changes.get_first_and_last_versions(versions, ["name"], constant="id")
    assert collect_sorted_rows(summary_df) == [
        (1, 4, ("a",), ("a",), False),
        (2, 4, ("a",), (None,), False),
    ]


def test_bulk_inserts(history):
    assert collect_sorted_rows(
        changes.find_bulk_inserts(history, ["id"], at_least=2)
    ) == [(day(0), 2, 2, 0, 1)]


def test_net_changes_exclude_reverted_changes(history):
    net_changes_df = changes.get_net_changes(history, ["id"], ["name"], day(0), day(5))
    assert collect_sorted_rows(net_changes_df) == [
        (2, "delete", "a"),
        (3, "insert", "c"),
    ]


def test_daily_totals_count_records_active_at_midnight(history):
    totals_df = compute_daily_totals(
        history, day(0).date(), day(3).date(), "name", "id"
    )
    assert collect_sorted_rows(
        totals_df, "day(as_of_date)", "name", "live", "total"
    ) == [
        (1, "a", 2, 3),
        (2, "a", 1, 1),
        *[(3, None, 1, 2), (3, "a", 1, 1)],
        *[(4, None, 1, 2), (4, "b", 1, 1), (4, "c", 1, 3)],
    ]


def test_snapshot_changes(spark):
    rows = [
        (1, 5, day(0)),
        (2, 5, day(0)),
        (1, 4, day(7)),
        (1, 6, day(7)),
        (1, 6, day(14)),
        (2, None, day(14)),
    ]
    snapshots_df = create_local_df(
        spark, rows, "id INT, size INT, ingested_at TIMESTAMP_NTZ"
    )
    actual = collect_sorted_rows(
        changes.diff_snapshots(snapshots_df, ["id"], ["size"]),
        "ingested_at",
        "id",
        "operation",
        "new.size",
    )
    assert actual[:2] == [(day(0), 1, "insert", 5), (day(0), 2, "insert", 5)]
    assert actual[2:] == [
        (day(7), 1, "update", 6),
        (day(7), 2, "delete", None),
        (day(14), 2, "insert", None),
    ]


def test_chain_gaps(spark):
    intervals = [
        (day(0), day(1)),
        (day(2), day(4)),
        (day(3), None),
        (day(5), day(6)),
        (day(6), OPEN_END_TIMESTAMP),
    ]
    rows = [
        (1, *interval, interval[1] == OPEN_END_TIMESTAMP, version)
        for version, interval in enumerate(intervals, start=1)
    ]
    schema = "id INT, effective_from TIMESTAMP_NTZ, effective_to TIMESTAMP_NTZ, is_current BOOLEAN, version BIGINT"
    gaps = collect_sorted_rows(
        find_chain_gaps(create_local_df(spark, rows, schema), ["id"]),
        "version",
        "gap_micros div 1000000",
        "kind",
    )
    assert gaps == [
        (1, DAY_SECONDS, "gap"),
        (2, -DAY_SECONDS, "overlap"),
        (3, None, "unknown"),
    ]
