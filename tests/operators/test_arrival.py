"""Test ingestion lag and late-arriving data reports against hand-computed results."""

from datetime import timedelta

import pytest

from tests.support import LANDED_ITEMS_SCHEMA, day, item, collect_sorted_rows
from tidemark import TableSpec
from tidemark.operators import arrival
from tidemark.runtime import create_local_df

DAY_SECONDS = 86_400
# Key 1's second change arrives after its third, and key 2 is ingested a day before its event time.
ROWS = [
    item(1, "first", 1, landed=1),
    item(1, "third", 3, landed=3),
    item(2, "early", 4, landed=3),
    item(1, "second", 2, landed=9),
    item(1, "first", 1, landed=9),
    item(3, "waiting", 5, landed=9),
]


@pytest.fixture(scope="module")
def landed(spark):
    landing_df = create_local_df(spark, ROWS, LANDED_ITEMS_SCHEMA)
    return landing_df, TableSpec.infer(landing_df.schema)


def test_daily_lag_counts_only_first_arrivals(landed):
    assert collect_sorted_rows(
        arrival.compute_daily_lag(*landed, timedelta(minutes=5))
    ) == [
        (day(1).date(), 1, 0, 0, 0, 0),
        (day(3).date(), 2, 0, 1, -DAY_SECONDS / 2, 0),
        (day(9).date(), 2, 2, 0, 5.5 * DAY_SECONDS, 7 * DAY_SECONDS),
    ]


def test_overlap_window_must_exceed_lateness_to_cover_change(landed):
    coverage_df = arrival.compute_overlap_coverage(
        *landed, [timedelta(days=1), timedelta(days=2)]
    )
    assert collect_sorted_rows(coverage_df) == [(1_440, 1, 5, 1), (2_880, 0, 5, 1)]


def test_ingestion_stall_requires_long_gap_and_pending_changes(landed):
    deliveries_df = arrival.deliveries(*landed).selectExpr(
        "'items' AS table_name", "id AS row_key", "* EXCEPT (id)"
    )
    stalls_df = arrival.find_ingestion_stalls(
        deliveries_df, longer_than=timedelta(days=2), grace=timedelta(days=4)
    )
    assert collect_sorted_rows(stalls_df) == [("items", day(3), day(9), 1, day(4))]


def test_late_versions(landed):
    assert collect_sorted_rows(arrival.find_late_versions(*landed)) == [
        (1, 2, day(2), day(9), day(3))
    ]


def test_restatements(landed):
    restatements_df = arrival.find_restatements(*landed, ["name"], day(2))
    assert collect_sorted_rows(restatements_df, "id", "known.name", "actual.name") == [
        (1, "first", "second")
    ]


def test_early_references(spark, landed):
    rows = [(10, 1, day(1)), (11, 2, day(2)), (12, 7, day(2)), (13, None, day(2))]
    child_df = create_local_df(
        spark, rows, "child INT, id BIGINT, ingested_at TIMESTAMP_NTZ"
    )
    result_df = arrival.find_early_references(child_df, "child", landed[0], "id")
    assert collect_sorted_rows(result_df) == [
        (11, 2, "early", day(2), day(3)),
        (12, 7, "orphan", day(2), None),
    ]
