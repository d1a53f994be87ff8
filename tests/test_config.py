"""Tests for up-front config validation and for inferring table specs from schemas."""

from datetime import timedelta

import pytest
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from tests.support import values
from tidemark import Publication, Replica, ReplicationConfig, TableFilter, TableSpec
from tidemark.model import build_schema
from tidemark.runtime import create_local_df


@pytest.mark.parametrize(
    "settings",
    [
        {"mode": "mirror"},
        {"mode": "cdc", "watermark_column": None},
        {"mode": "scd2", "watermark_column": " "},
        {"overlap": timedelta(hours=-1)},
        {"target_lag": timedelta(0)},
        {"batch_bytes": 0},
        {"mode": "cdc", "enrich": "customers"},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ReplicationConfig(**settings)


@pytest.mark.parametrize(
    ("tables", "admitted"),
    [
        (TableFilter(), ["orders", "Orders_2", "stock"]),
        (TableFilter(include=" ORDERS , stock,"), ["orders", "stock"]),
        (TableFilter(exclude="orders"), ["Orders_2", "stock"]),
        (TableFilter(include="orders", exclude="orders"), ["orders"]),
        (TableFilter(include=" , ", exclude="stock"), ["orders", "Orders_2"]),
        (TableFilter(pattern="_rders%"), ["orders", "Orders_2"]),
        (TableFilter(pattern="s.ock"), []),
        (TableFilter(pattern=r"%\_%"), ["Orders_2"]),
    ],
)
def test_table_filter(spark, tables, admitted):
    table_names = ["orders", "Orders_2", "stock"]
    records_df = create_local_df(
        spark,
        [("shop", name) for name in table_names],
        "source_schema STRING, source_table STRING",
    )
    assert [name for name in table_names if tables.admits(name)] == admitted
    assert values(records_df.where(tables.admits_record()), "source_table") == sorted(
        admitted
    )


def test_multi_schema_config_accepts_qualified_and_unqualified_table_names():
    table_filter = TableFilter(exclude="tmp, eu.orders", schemas="%")
    assert [*filter(table_filter.admits, ["eu.tmp", "eu.orders", "us.orders"])] == [
        "us.orders"
    ]
    config = ReplicationConfig(
        tables=table_filter, keys={"orders": ["id"], "US.orders": ["code"]}
    )
    assert [config.keys_of(name) for name in ("eu.orders", "us.orders")] == [
        ["id"],
        ["code"],
    ]


def test_loads_target_lag_batch_size_and_schemas_from_toml(spark):
    settings_toml = """
        warehouse = "lake"
        source = { kind = "metastore", schema_name = "default" }
        replication = { target_lag_minutes = 0.5, batch_bytes = 1000, tables = { schemas = "def%" } }
        publish = { history_schema = "history" }
    """
    replica = Replica.from_toml(spark, settings_toml)
    assert (replica.config.poll_interval, replica.config.batch_bytes) == (
        "30000 milliseconds",
        1000,
    )
    assert replica.source.discover().schema_name == "def%"
    assert replica.warehouse.publication == Publication("raw", "history")


def test_spec_infers_key_watermark_and_delete_flag_case_insensitively():
    landing_schema = build_schema(
        Id=LongType(),
        UPDATED_AT=StringType(),
        Is_Deleted=StringType(),
        Source_System=StringType(),
    )
    typed_schema = build_schema(
        Id=LongType(), UPDATED_AT=TimestampNTZType(), Is_Deleted=BooleanType()
    )
    assert TableSpec.infer(landing_schema) == TableSpec(
        typed_schema, ("Id",), "UPDATED_AT", "Is_Deleted"
    )


def test_spec_without_watermark_falls_back_to_ingestion_time():
    assert TableSpec.infer(build_schema(id=LongType())).time_column == "ingested_at"


@pytest.mark.parametrize(
    ("names", "keys"),
    [(["ingested_at"], None), (["id", "version"], None), (["id"], ["id", "site"])],
)
def test_spec_rejects_tables_incompatible_with_scd2(names, keys):
    with pytest.raises(ValueError):
        TableSpec.infer(build_schema(**dict.fromkeys(names, LongType())), keys)
