"""Tests that stored history and current tables stay in sync with their landing table."""

from tests.support import LANDED_ITEMS_SCHEMA, day, item, collect_sorted_rows, values
from tidemark import HistoryTables, ReplicationConfig, TableFilter
from tidemark.plans.history_tables import discover_history_tables, refresh_all
from tidemark.plans.validation import apply_and_verify, verify_redelivery
from tidemark.runtime import create_local_df

SEED_ROWS = [item(key, "seed", 10) for key in range(1, 9)]


def landed(warehouse, rows):
    return create_local_df(warehouse.spark, rows, LANDED_ITEMS_SCHEMA)


def seed_tables(warehouse, *extra_rows):
    tables = HistoryTables(warehouse, "items")
    tables.load(landed(warehouse, [*SEED_ROWS, *extra_rows]))
    return tables


def test_applies_every_mutation_type(warehouse):
    tables = seed_tables(warehouse, item(7, "seed", 11, "true"))
    batch = [
        item(1, "seed", 10, landed=101),
        item(2, "first", 20),
        item(2, "second", 21),
        item(3, "late", 5),
        (4, "undated", None, None, day(101)),
        item(7, "back", 20),
        item(8, "seed", 20, "true"),
        *[item(key, "bulk", 30) for key in (10, 11, 12)],
    ]
    outcomes = dict(
        collect_sorted_rows(
            apply_and_verify(tables, landed(warehouse, batch)), "id", "outcome"
        )
    )
    existing_key_outcomes = {
        1: "unchanged",
        2: "updated",
        3: "backfilled",
        4: "unchanged",
        7: "restored",
        8: "deleted",
    }
    assert outcomes == existing_key_outcomes | dict.fromkeys([10, 11, 12], "inserted")
    assert [row.name for row in tables.lookup(2).collect()] == [
        "seed",
        "first",
        "second",
    ]
    assert tables.counts().first().asDict() == {
        "landing_rows": 19,
        "rejected_rows": 1,
        "versions": 17,
        "current_versions": 11,
        "historical_versions": 6,
        "current_rows": 10,
    }


def test_redelivery_only_changes_landing_table(warehouse):
    stages_df = verify_redelivery(seed_tables(warehouse), landed(warehouse, SEED_ROWS))
    assert collect_sorted_rows(
        stages_df, "stage", "landing_rows", "versions", "current_rows", "changed_rows"
    ) == [
        ("after", 16, 8, 8, 0),
        ("before", 8, 8, 8, 0),
    ]


def test_redelivery_check_detects_new_row(warehouse):
    stages_df = verify_redelivery(
        seed_tables(warehouse), landed(warehouse, [item(9, "new", 20)])
    )
    assert values(stages_df, "changed_rows") == [0, 2]


def test_refresh_without_new_rows_writes_nothing(warehouse):
    tables = seed_tables(warehouse)
    tables.refresh()
    assert [
        table.revision for table in (tables.history, tables.current, tables.rejects)
    ] == [1, 1, 1]


def test_discovers_landing_tables_and_isolates_refresh_failures(spark, warehouse):
    for name, columns in [
        ("bare", ["'x' AS source_system"]),
        ("clash", ["id", "id AS version"]),
        ("left_out", ["id"]),
    ]:
        warehouse.landing(name).create(spark.range(1).selectExpr(*columns).schema)
    warehouse.landing("items").append(landed(warehouse, SEED_ROWS))
    tables = discover_history_tables(
        warehouse, ReplicationConfig(tables=TableFilter(exclude="LEFT_OUT"))
    )
    statuses = {
        table.table_name: table.status
        for table in refresh_all(warehouse, tables).tables
    }
    assert statuses == {"bare": "skipped", "clash": "failed", "items": "refreshed"}
