"""Tests for ingesting tables from multiple schemas through a single feed."""

from tests.support import day, stop_before_publishing, collect_sorted_rows, values
from tidemark import (
    FolderSource,
    HistoryTables,
    Replica,
    ReplicationConfig,
    TableFilter,
)
from tidemark.runtime import create_local_df
from tidemark.sources.catalog import LISTING_SCHEMA
from tidemark.sources.json_records import FEED_SCHEMA

TABLES = [
    ("shop", "items"),
    ("shop_eu", "items"),
    ("shop", "left_out"),
    ("Shop", "items"),
    ("other", "items"),
]


def test_ingests_only_selected_tables_and_recovers_failed_tables(
    spark, warehouse, tmp_path
):
    listing_path = str(tmp_path / "listing")
    input_dir = str(tmp_path / "inbox")
    columns = [
        (*table, "BASE TABLE", "id", 1, "integer", None, None, None) for table in TABLES
    ]
    create_local_df(spark, columns, LISTING_SCHEMA).write.parquet(listing_path)
    config = ReplicationConfig(tables=TableFilter(exclude="left_out", schemas="shop%"))
    replica = Replica(
        FolderSource(spark, str(tmp_path), "shop", listing=listing_path),
        warehouse,
        config,
    )

    def write_and_ingest(records):
        create_local_df(spark, records, FEED_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        replica.ingest_feed(input_dir).awaitTermination()

    records = [
        (record_id, *table, day(1), f'{{"id": "0{record_id}"}}')
        for record_id, table in enumerate(TABLES)
    ]
    with stop_before_publishing(warehouse.table("history", "shop_eu.items").path):
        write_and_ingest(records)
    assert values(HistoryTables(warehouse, "shop.items").current.read(), "id") == [0]
    with stop_before_publishing(warehouse.landing("shop.items").path):
        write_and_ingest([(9, "shop", "items", day(2), '{"id": 9}')])
    assert collect_sorted_rows(warehouse.quarantine.read(), "record_id", "reason") == [
        (9, "landing_failed")
    ]
    assert values(HistoryTables(warehouse, "shop_eu.items").current.read(), "id") == [1]

    write_and_ingest(records)
    assert (
        warehouse.names("landing") == ["SHOP.ITEMS", "SHOP_EU.ITEMS"]
        and warehouse.quarantine.read().isEmpty()
    )
    assert values(warehouse.landing("shop.items").read(), "id") == ["00", "9"]
    assert values(HistoryTables(warehouse, "shop.items").current.read(), "id") == [0, 9]

    replica.only("left_out, items").ingest_feed(input_dir).awaitTermination()
    assert [
        warehouse.landing(name).read().count()
        for name in ("shop.items", "shop.left_out")
    ] == [2, 1]
