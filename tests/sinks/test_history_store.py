"""Tests that a refresh reads and rewrites only the history partitions affected by its batch."""

from time import time

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LANDED_ITEMS_SCHEMA,
    Stopped,
    day,
    item,
    get_physical_plan,
    stop_before_publishing,
    collect_sorted_rows,
    values,
)
from tidemark import HistoryTables, Warehouse, build_history, current_state
from tidemark.plans.recovery import roll_back_loads
from tidemark.runtime import create_local_df
from tidemark.sinks.history_store import OPEN_PERIOD
from tidemark.sinks.table import StoredTable

NUM_KEYS = 1_000


def load(tables, *rows):
    tables.load(create_local_df(tables.warehouse.spark, rows, LANDED_ITEMS_SCHEMA))


def matches_full_rebuild(tables):
    landing_df = tables.landing.read()
    spec = tables.spec
    history_matches = collect_sorted_rows(tables.history.read()) == collect_sorted_rows(
        build_history(landing_df, spec)
    )
    return history_matches and (
        not spec.keys
        or collect_sorted_rows(tables.current.read())
        == collect_sorted_rows(current_state(landing_df, spec))
    )


@pytest.fixture(scope="module")
def ranged(ranged_spark, tmp_path_factory):
    """Build a history spanning several key ranges, with a change per key in each month from January to April."""
    tables = HistoryTables(
        Warehouse(ranged_spark, str(tmp_path_factory.mktemp("ranged"))), "items"
    )
    names = {
        (key, day_no): f"{hash((key, day_no)) ** 2:x}"
        for key in range(NUM_KEYS)
        for day_no in (5, 35, 65, 95)
    }
    load(tables, *[item(key, name, day_no) for (key, day_no), name in names.items()])
    assert len({partition.first_key for partition in tables.history.partitions()}) > 2
    return tables


@pytest.fixture
def periods_touched(ranged, monkeypatch):
    """Provide a function that loads rows for one key range and returns the scanned and rewritten periods."""
    original_scan, scanned = StoredTable.scan, set()

    def spy_scan(table, partitions=None):
        if table.path == ranged.history.path:
            scanned.update(partitions)
        return original_scan(table, partitions)

    def load_and_track(*rows):
        files = {
            part: set(ranged.history.read({part}).inputFiles())
            for part in ranged.history.partitions()
        }
        revision_before = ranged.current.revision
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "scan", spy_scan)
            load(ranged, *rows)
        files_after = set(ranged.history.read().inputFiles())
        assert (
            len({partition.first_key for partition in scanned})
            == 1
            >= len(ranged.current.partitions(after=revision_before))
        )
        return {partition.period for partition in scanned}, {
            part.period for part in files if files[part] - files_after
        }

    return load_and_track


def test_in_order_change_does_not_scan_closed_partitions(ranged, periods_touched):
    assert periods_touched(item(1, "punctual", 96), item(2, "gone", 97, "true")) == (
        {OPEN_PERIOD},
        {OPEN_PERIOD},
    )
    assert matches_full_rebuild(ranged)


def test_late_row_scans_only_its_key_range_from_its_month_onward(
    ranged, periods_touched
):
    assert periods_touched(item(3, "late", 80)) == (
        {202503, 202504, OPEN_PERIOD},
        {202504, OPEN_PERIOD},
    )
    assert matches_full_rebuild(ranged)


def test_redelivery_rewrites_no_partitions(ranged, periods_touched):
    assert periods_touched(*ranged.landing.read().where("id = 4").collect())[1] == set()


def test_lookup_prunes_partitions_to_one_key_range(ranged):
    versions_df = ranged.lookup(NUM_KEYS - 1)
    assert [row.version for row in versions_df.collect()] == [1, 2, 3, 4]
    assert len(
        versions_df.inputFiles()
    ) == 4 and "PartitionFilters: [isnotnull(_first_key" in get_physical_plan(
        versions_df
    )


def test_build_and_merge_each_shuffle_output_once(
    spark_at_scale, tmp_path, monkeypatch
):
    tables = HistoryTables(Warehouse(spark_at_scale, str(tmp_path)), "items")
    original_load = StoredTable._load
    plans = []

    def spy_load(table, state, df, marks):
        if table.path == tables.history.path:
            plans.append(get_physical_plan(df))
        return original_load(table, state, df, marks)

    monkeypatch.setattr(StoredTable, "_load", spy_load)
    load(
        tables,
        *[item(key, "a", day_no) for key in [None, *range(200)] for day_no in (5, 35)],
    )
    load(
        tables,
        item(None, "late", 20),
        item(1, "late", 1),
        item(2, "punctual", 70),
        item(3, "a", 5),
    )
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert matches_full_rebuild(tables)


def test_row_hash_compresses_well_below_its_string_length(ranged):
    row_groups = [
        pq.read_metadata(path).row_group(0)
        for path in ranged.history.read().inputFiles()
    ]
    chunks = [
        row_group.column(ranged.history.schema.names.index("row_hash"))
        for row_group in row_groups
    ]
    assert sum(chunk.total_compressed_size for chunk in chunks) < 24 * sum(
        chunk.num_values for chunk in chunks
    )


def test_keyless_history_is_merged_incrementally(warehouse):
    tables = HistoryTables(warehouse, "items", keys=[])
    load(tables, *[item(key, "a", 30 * key) for key in range(4)])
    oldest_partition = min(
        partition
        for partition in tables.history.partitions()
        if partition.period != OPEN_PERIOD
    )
    load(tables, item(7, "late", 70), item(8, "punctual", 200))
    assert matches_full_rebuild(
        tables
    ) and oldest_partition not in tables.history.partitions(after=1)
    assert values(tables.current.read(), "id") == [8]


@pytest.mark.parametrize("stopped_before", [None, "history"])
def test_rollback_reopens_versions_closed_by_bad_loads(warehouse, stopped_before):
    tables = HistoryTables(warehouse, "items")
    redelivered = (3, "saved", 2)
    load(tables, item(1, "good", 1, landed=1), item(*redelivered, landed=1))
    load(
        tables,
        item(1, "bad", 40, "true", landed=50),
        item(2, "bad", 2, landed=50),
        item(*redelivered, landed=50),
    )
    warehouse.watermarks.put("items", day(40))
    if stopped_before:
        with stop_before_publishing(
            f"{warehouse.root}/{stopped_before}"
        ), pytest.raises(Stopped):
            roll_back_loads(tables, day(50), day(51))
    roll_back_loads(tables, day(50), day(51))
    revisions = [
        table.revision for table in (tables.landing, tables.history, tables.current)
    ]
    roll_back_loads(tables, day(50), day(51))
    assert collect_sorted_rows(tables.history.read(), "id", "name", "is_current") == [
        (1, "good", True),
        (3, "saved", True),
    ]
    assert (
        values(tables.current.read(), "id") == [1, 3]
        and warehouse.watermarks.get("items") is None
    )
    assert [
        table.revision for table in (tables.landing, tables.history, tables.current)
    ] == revisions


def test_lag_is_measured_from_oldest_load_not_applied_to_current_table(
    warehouse, monkeypatch
):
    tables = HistoryTables(warehouse, "items")
    with monkeypatch.context() as patch:
        patch.setattr("tidemark.sinks.table.time", lambda: time() - 3_600)
        with stop_before_publishing(tables.current.path), pytest.raises(Stopped):
            load(tables, item(1, "a", 1))
    assert tables.refresh() > 3_600 and tables.refresh() == 0
