"""Tests that published tables can be queried by name from other Spark sessions."""

from pyspark.sql.types import StructType

from tests.support import MemorySource, day, collect_sorted_rows
from tidemark import Publication, Replica, Warehouse


def test_refreshes_are_visible_via_sql_in_another_session(spark, tmp_path):
    source = MemorySource(spark).put("items", [(1, "a", day(1))])
    reader_session = spark.newSession()
    replica = Replica(
        source, Warehouse(spark, str(tmp_path), Publication("shop_raw", "shop_dim"))
    )
    replica.replicate().raise_on_failure()
    assert collect_sorted_rows(
        reader_session.sql("SELECT * FROM shop_dim.items_current")
    ) == [(1, "a", day(1))]

    source.put("items", [(1, "b", day(2))])
    replica.replicate().raise_on_failure()
    assert collect_sorted_rows(
        reader_session.sql("SELECT * FROM shop_dim.items_current")
    ) == [(1, "b", day(2))]
    assert collect_sorted_rows(
        reader_session.sql("SELECT version, name FROM shop_dim.items_scd2")
    ) == [(1, "a"), (2, "b")]
    assert replica.publish() == [
        "shop_raw.items",
        "shop_dim.items_scd2",
        "shop_dim.items_current",
    ]
    assert collect_sorted_rows(
        reader_session.sql("SELECT name FROM shop_raw.items")
    ) == [("a",), ("b",)]


def test_view_reflects_adopted_files_and_schema_evolution(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "new"), Publication("odd_raw")).landing(
        "eu.price/list"
    )
    spark.range(1).write.parquet(str(tmp_path / "old"))
    table.adopt(str(tmp_path / "old"), StructType.fromDDL("id BIGINT, size INT"))
    table.append(spark.sql("SELECT 1L AS id, 2 AS size"))
    table.alter(StructType.fromDDL("id BIGINT, size DOUBLE"))
    table.append(spark.sql("SELECT 2L AS id, 2.5D AS size"))
    assert collect_sorted_rows(spark.table("odd_raw.eu__price_2f_list")) == [
        (0, None),
        (1, 2.0),
        (2, 2.5),
    ]
    table.replace(table.read().limit(0))
    assert spark.table("odd_raw.eu__price_2f_list").isEmpty()
