"""End-to-end CLI tests covering settings files, output tables and exit codes."""

import json
from datetime import timedelta
from decimal import Decimal
from itertools import starmap

import pytest

from tests.feeds import record
from tests.support import ITEMS, day, to_millis_string, collect_sorted_rows
from tidemark import Replica
from tidemark.cli import main
from tidemark.runtime import create_local_df
from tidemark.sources.catalog import LISTING_SCHEMA
from tidemark.sources.json_records import FEED_SCHEMA


@pytest.fixture
def settings(tmp_path):
    path = tmp_path / "replica.toml"
    path.write_text(f"""
        warehouse = "{tmp_path}/warehouse"
        source = {{ kind = "folder", folder = "{tmp_path}/source", schema_name = "shop" }}
    """)
    return str(path)


def test_replica_lifecycle_from_initial_load_to_repair(
    spark, settings, tmp_path, capsys
):
    def overwrite_source(*keys):
        items_df = create_local_df(
            spark,
            [(key, "a", day(key), False) for key in keys],
            f"{ITEMS}, is_deleted BOOLEAN",
        )
        items_df.write.parquet(f"{tmp_path}/source/items.parquet", mode="overwrite")

    overwrite_source(1, 2)
    assert main(["inventory", settings]) == 0
    assert "updated_at" in capsys.readouterr().out
    assert main(["backfill", settings, "--steps", "2"]) == 0
    assert main(["refresh", settings]) == 0

    overwrite_source(1, 3)
    assert main(["replicate", settings, "--tables", "ITEMS"]) == 0
    assert main(["validate", settings]) == 1
    assert main(["close-deleted", settings]) == 0
    assert main(["compact", settings]) == 0
    assert main(["validate", settings]) == 0

    assert (
        main(["recover-watermarks", settings, "--output", f"{tmp_path}/watermarks"])
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/watermarks"), "landed_max", "status"
    ) == [(day(3), "equal")]
    statement = "SELECT id, max(version) AS versions FROM items_scd2 GROUP BY id"
    assert main(["sql", settings, statement, "--output", f"{tmp_path}/answer"]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answer")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert main(["superseded", settings]) == 0
    assert "landing/ITEMS/data/" in capsys.readouterr().out
    assert (
        main(
            [
                "rollback",
                settings,
                "items",
                "2025-01-01",
                "2999-01-01",
                "--output",
                f"{tmp_path}/left",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/left"),
        "landing_rows",
        "versions",
        "current_rows",
    ) == [(0, 0, 0)]


def test_csv_export_and_feed_merge_into_one_typed_history(spark, tmp_path):
    columns = [
        ("id", "bigint"),
        ("price", "numeric"),
        ("updated_at", "timestamp without time zone"),
    ]
    listing_rows = [
        ("shop", "items", "BASE TABLE", name, n, data_type, None, 9, 2)
        for n, (name, data_type) in enumerate(columns)
    ]
    create_local_df(spark, listing_rows, LISTING_SCHEMA).write.parquet(
        f"{tmp_path}/listing"
    )
    (tmp_path / "items.csv").write_text(
        "id,price,updated_at\n1,2.5,2025-01-02 00:00:00\n"
    )
    payloads = [
        json.dumps({"id": 1, "price": price, "updated_at": to_millis_string(day(n))})
        for n, price in [(1, 2.5), (2, 3)]
    ]
    create_local_df(
        spark, starmap(record, enumerate(payloads)), FEED_SCHEMA
    ).write.parquet(f"{tmp_path}/feed")
    settings_path = tmp_path / "replica.toml"
    settings_path.write_text(f"""
        warehouse = "{tmp_path}/warehouse"
        [source]
        kind = "folder"
        folder = "{tmp_path}"
        schema_name = "shop"
        listing = "{tmp_path}/listing"
        file_format = "csv"
        options = {{ header = "true" }}
    """)

    assert main(["create-tables", str(settings_path)]) == 0
    assert main(["migrate", str(settings_path)]) == 0
    assert main(["replicate", str(settings_path)]) == 0
    assert main(["ingest-feed", str(settings_path), f"{tmp_path}/feed"]) == 0
    history_df = Replica.from_toml(spark, settings_path.read_text()).sql(
        "SELECT version, price, updated_at FROM items_scd2"
    )
    assert collect_sorted_rows(history_df) == [
        (1, Decimal("2.50"), day(1)),
        (2, Decimal("3.00"), day(2)),
    ]


def test_sales_command_prints_report(spark, data_root, capsys):
    assert main(["sales", "row_count_parity", str(data_root / "sf0.001")]) == 0
    assert "append_ok" in capsys.readouterr().out


def test_toml_settings_populate_source_and_config(spark, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    settings_toml = """
        warehouse = "replica"
        [source]
        kind = "jdbc"
        url = "jdbc:postgresql://db.example.com/shop"
        schema_name = "shop"
        options = { user = "loader" }
        options_from_env = { password = "SHOP_PASSWORD" }
        [replication]
        mode = "cdc"
        overlap_minutes = 30
        tables = { exclude = "scratch" }
        keys = { stock = ["id", "site"] }
    """
    replica = Replica.from_toml(spark, settings_toml)
    assert replica.source.options == {
        "user": "loader",
        "password": "made-up",
    } and "made-up" not in repr(replica)
    assert (replica.config.overlap, replica.config.keys_of("STOCK")) == (
        timedelta(minutes=30),
        ["id", "site"],
    )
    assert not replica.config.tables.admits("scratch")
    with pytest.raises(TypeError, match="mood"):
        Replica.from_toml(spark, settings_toml.replace("mode", "mood"))
