"""Tests for the three replication modes and recovery from interrupted runs."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    ITEMS,
    MemorySource,
    day,
    stop_before_publishing,
    collect_sorted_rows,
    values,
)
from tidemark import HistoryTables, Replica, ReplicationConfig
from tidemark.config import MODES
from tidemark.plans.replicate import replicate
from tidemark.sales.tables import CUSTOMERS
from tidemark.sinks.table import StoredTable
from tidemark.sinks.warehouse import RECENT, UNREADABLE
from tidemark.sources.catalog import Catalog, SourceColumn

MIRROR = ReplicationConfig("gold_mirror", None)
GATED = ReplicationConfig("gold_mirror")
CDC = ReplicationConfig("cdc")
INITIAL_ROWS = [(1, "a", day(1)), (2, "b", day(2)), (3, "undated", None)]
UPDATED_ROWS = [(1, "changed", day(3)), (3, "undated", None)]


@pytest.fixture
def source(spark):
    return MemorySource(spark).put("items", INITIAL_ROWS)


def landed_names(warehouse):
    return values(warehouse.landing("items").read(), "name")


def test_mirror_overwrites_target_and_adds_load_metadata(source, warehouse):
    replicate(source, warehouse, MIRROR)
    replicate(
        source.put("items", UPDATED_ROWS),
        warehouse,
        MIRROR,
        day(9) + timedelta(milliseconds=750),
    )
    load_metadata = ("SOURCE_DW", "items", "shop", "gold_mirror", day(9))
    assert collect_sorted_rows(warehouse.landing("items").read()) == [
        (*row, *load_metadata) for row in UPDATED_ROWS
    ]
    replicate(source.put("items", []), warehouse, MIRROR).raise_on_failure()
    assert landed_names(warehouse) == []


def test_mirror_appends_when_replace_is_disabled(source, warehouse):
    for _ in range(2):
        replicate(
            source, warehouse, ReplicationConfig("gold_mirror", None, replace=False)
        )
    assert len(landed_names(warehouse)) == 2 * len(INITIAL_ROWS)


def test_mirror_rejects_compaction(source, warehouse):
    with pytest.raises(ValueError, match="must keep the rows"):
        Replica(source, warehouse, MIRROR).compact()


def test_change_detection_reloads_only_when_source_has_newer_change(source, warehouse):
    snapshots = [INITIAL_ROWS, INITIAL_ROWS[1:], UPDATED_ROWS]
    statuses = [
        replicate(source.put("items", rows), warehouse, GATED).tables[0].status
        for rows in snapshots
    ]
    assert statuses == ["loaded", "unchanged", "loaded"]


def test_interrupted_mirror_preserves_previous_load_and_watermark(source, warehouse):
    replicate(source, warehouse, GATED)
    with stop_before_publishing(warehouse.landing("items").path):
        assert replicate(source.put("items", UPDATED_ROWS), warehouse, GATED).failed
    assert (landed_names(warehouse), warehouse.watermarks.get("items")) == (
        ["a", "b", "undated"],
        day(2),
    )


def test_cdc_appends_only_rows_strictly_after_watermark(source, warehouse):
    replicate(source, warehouse, CDC)
    source.put("items", [*UPDATED_ROWS, (4, "committed late", day(2))])
    rows_loaded = [
        replicate(source, warehouse, CDC).tables[0].rows_loaded for _ in range(2)
    ]
    assert (rows_loaded, landed_names(warehouse)) == ([1, 0], ["a", "b", "changed"])
    assert warehouse.watermarks.get("items") == day(3)


def test_overlap_loads_late_commits_once_without_rewinding_watermark(source, warehouse):
    config = ReplicationConfig("cdc", overlap=timedelta(days=2))
    replicate(source, warehouse, config)
    source.put("items", [INITIAL_ROWS[0], (4, "committed late", day(1.5))])
    assert [
        replicate(source, warehouse, config).tables[0].rows_loaded for _ in range(2)
    ] == [1, 0]
    assert warehouse.watermarks.get("items") == day(2)


def test_overlap_scans_previous_loads_only_once(source, warehouse, monkeypatch):
    config = ReplicationConfig("cdc", overlap=timedelta(days=2))
    scanned = []
    replace = StoredTable.replace
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda *args: (scanned.append(args[1].inputFiles()), replace(*args)),
    )
    for key in range(4):
        replicate(
            source.put("items", [(key, "a", day(10 * key))]), warehouse, config
        ).raise_on_failure()
    assert [sum("/landing/" in file for file in files) for files in scanned] == [
        1,
        1,
        1,
    ]
    assert values(warehouse.table(RECENT, "items").read(), "id") == [2]


@pytest.mark.parametrize("mode", MODES)
def test_source_type_widening_preserves_exact_values(source, warehouse, mode):
    replica = Replica(source, warehouse, ReplicationConfig(mode))
    old_row = (1, Decimal("1.23"), 2, 7, day(1))
    new_row = (2, Decimal("1.2349"), 2.75, "A-7", day(2))
    source.put(
        "items",
        [old_row],
        "id INT, price DECIMAL(5, 2), size INT, code INT, updated_at TIMESTAMP_NTZ",
    )
    replica.replicate().raise_on_failure()
    source.put(
        "items",
        [new_row],
        "id INT, price DECIMAL(9, 4), size DOUBLE, code STRING, updated_at TIMESTAMP_NTZ",
    )
    replica.replicate().raise_on_failure()
    target = (
        HistoryTables(warehouse, "items").current
        if mode == "scd2"
        else warehouse.landing("items")
    )
    retained_rows = [] if mode == "gold_mirror" else [(Decimal("1.23"), 2.0, "7")]
    assert collect_sorted_rows(target.read(), "price", "size", "code") == [
        *retained_rows,
        new_row[1:4],
    ]


@pytest.mark.parametrize(
    ("mode", "status"), [("gold_mirror", "loaded"), ("cdc", "failed")]
)
def test_only_mirror_accepts_non_widening_type_change(source, warehouse, mode, status):
    config = ReplicationConfig(mode)
    schema = "id INT, price {}, updated_at TIMESTAMP_NTZ"
    replicate(
        source.put(
            "items", [(1, Decimal("1.23"), day(1))], schema.format("DECIMAL(5, 2)")
        ),
        warehouse,
        config,
    )
    (outcome,) = replicate(
        source.put("items", [(1, 1e-9, day(2))], schema.format("DOUBLE")),
        warehouse,
        config,
    ).tables
    assert outcome.status == status and (
        status == "loaded" or "price cannot go from" in outcome.message
    )
    assert values(warehouse.landing("items").read(), "price") == [
        1e-9 if status == "loaded" else Decimal("1.23")
    ]


@pytest.mark.parametrize("mode", MODES)
def test_unparseable_value_quarantines_entire_row(source, warehouse, mode):
    types = {
        "id": "bigint",
        "updated_at": "timestamp without time zone",
        "is_deleted": "boolean",
    }
    source.discover = lambda: Catalog.of(
        "shop", {"items": tuple(map(SourceColumn, types, types.values()))}
    )
    # The unparseable delete flag is synthetic test data.
    rows = [("1", "2025-01-02", "no"), ("2", "2025-01-03", "DELETED")]
    source.put("items", rows, "id STRING, updated_at STRING, is_deleted STRING")
    (outcome,) = replicate(source, warehouse, ReplicationConfig(mode)).tables
    assert (outcome.rows_loaded, outcome.message) == (
        1,
        "1 rows with unreadable text were set aside",
    )
    assert collect_sorted_rows(warehouse.landing("items").read(), *types) == [
        (1, day(1), False)
    ]
    assert collect_sorted_rows(
        warehouse.table(UNREADABLE, "items").read(), *types, "reject_column"
    ) == [(*rows[1], "is_deleted")]


def test_table_failure_does_not_block_other_tables(source, warehouse):
    report = replicate(source.put("codes", [(1,)], "id INT"), warehouse, CDC)
    assert collect_sorted_rows(
        report.to_frame(), "table_name", "status", "rows_loaded"
    ) == [
        ("codes", "failed", 0),
        ("items", "loaded", 2),
    ]
    with pytest.raises(RuntimeError, match="codes: .*no watermark column"):
        report.raise_on_failure()


def test_new_source_column_evolves_landing_and_history_schemas(source, warehouse):
    replica = Replica(source, warehouse)
    replica.replicate()
    source.put(
        "items",
        [(1, "a", day(1), False), (2, "b", day(5), True)],
        f"{ITEMS}, is_deleted BOOLEAN",
    )
    replica.replicate().raise_on_failure()
    tables = HistoryTables(warehouse, "items")
    assert collect_sorted_rows(
        tables.history.read(), "id", "version", "is_deleted"
    ) == [(1, 1, False), (2, 1, False), (2, 2, True)]
    assert collect_sorted_rows(tables.current.read()) == [(1, "a", day(1))]


def test_history_supports_special_column_names_and_complex_types(
    spark, source, warehouse
):
    columns = [
        "'x' AS `a.b`",
        "'y' AS copies",
        "binary('z') AS `select`",
        "map(1, id) AS pairs",
        "array(id) AS `a``b`",
    ]
    replica = Replica(source, warehouse)
    for seconds in (1, 2):
        source.tables["items"] = spark.range(2).selectExpr(
            "id", f"timestamp_seconds({seconds}) AS Updated_At", *columns
        )
        replica.replicate().raise_on_failure()
    replica.compact().raise_on_failure()
    history_df = HistoryTables(warehouse, "items").history.read()
    assert collect_sorted_rows(history_df, "pairs[1]", "version") == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
    ]


@pytest.mark.parametrize("step", ["landing", "watermarks", "history", "current"])
def test_next_run_recovers_from_interruption_at_any_step(source, warehouse, step):
    replica = Replica(source, warehouse)
    tables = HistoryTables(warehouse, "items")
    replica.replicate()
    source.put("items", UPDATED_ROWS)
    with stop_before_publishing(f"{warehouse.root}/{step}"):
        assert replica.replicate().failed
    replica.replicate().raise_on_failure()
    assert collect_sorted_rows(tables.history.read(), "id", "version", "name") == [
        (1, 1, "a"),
        (1, 2, "changed"),
        (2, 1, "b"),
    ]
    assert collect_sorted_rows(tables.current.read(), "id", "name") == [
        (1, "changed"),
        (2, "b"),
    ]


def test_resync_recovers_missed_changes_without_duplicates(source, warehouse):
    replica = Replica(source.put("others", INITIAL_ROWS), warehouse)
    replica.replicate()
    source.put("items", [*INITIAL_ROWS, (4, "lost", day(0))])
    replica.only("items").resync().raise_on_failure()
    assert collect_sorted_rows(
        HistoryTables(warehouse, "items").history.read(), "id", "version"
    ) == [(1, 1), (2, 1), (4, 1)]
    assert [
        warehouse.watermarks.times_cleared(table) for table in ("items", "others")
    ] == [1, 0]


def test_rows_are_enriched_exactly_once_when_interrupted_after_landing(
    spark, warehouse
):
    source = MemorySource(spark)
    tables = HistoryTables(warehouse, "firms")
    replica = Replica(source, warehouse, ReplicationConfig(enrich="Firms"))
    rows = [
        (
            key,
            "straße",
            None,
            Decimal(key * 4_000_000),
            2,
            "west",
            None,
            day(key),
            False,
        )
        for key in (1, 2)
    ]
    source.put("firms", rows[:1], CUSTOMERS.columns)
    replica.replicate().raise_on_failure()
    source.put("firms", rows, CUSTOMERS.columns)
    with stop_before_publishing(tables.enriched.path):
        assert replica.replicate().failed
    replica.replicate().raise_on_failure()
    enriched_rows = collect_sorted_rows(
        tables.enriched.read(), "company_name_upper", "region_code", "revenue_tier"
    )
    assert enriched_rows == [
        ("STRASSE", "W", "COMMERCIAL"),
        ("STRASSE", "W", "MID_MARKET"),
    ]
    assert replica.validate().summary == "14 passed, 0 failed, 14 total"
