"""Tests for table discovery and source-to-landing type mapping."""

import pytest

from tests.support import ITEMS, day, get_physical_plan, values
from tidemark import FolderSource, MetastoreSource
from tidemark.runtime import create_local_df
from tidemark.sources.catalog import Catalog, SourceColumn


@pytest.mark.parametrize(
    ("column", "landing_type"),
    [
        (SourceColumn("c", "INTEGER"), "int"),
        (SourceColumn("c", "real"), "float"),
        (SourceColumn("c", "timestamp with time zone"), "timestamp"),
        (SourceColumn("c", "timestamp without time zone"), "timestamp_ntz"),
        (SourceColumn("c", "numeric", precision=15, scale=0), "decimal(15,0)"),
        (SourceColumn("c", "numeric", precision=39, scale=2), "string"),
        (SourceColumn("c", "numeric", precision=2, scale=3), "string"),
        (SourceColumn("c", "numeric"), "string"),
        (SourceColumn("c", "interval"), "string"),
        (SourceColumn("c", None), "string"),
    ],
)
def test_maps_source_types_to_landing_types(column, landing_type):
    assert column.landing_type.simpleString() == landing_type


def test_tables_differing_only_in_case_get_distinct_landing_names():
    catalog = Catalog.of("shop", {"items": None, "Items": None, "ITEMS": ()})
    assert [catalog.table(name).landing_name for name in ("Items", "items")] == [
        "ITEMS",
        "ITEMS#2",
    ]


def test_folder_source_discovers_tables_and_pushes_down_watermark_filter(
    spark, tmp_path
):
    items_df = create_local_df(
        spark, [(1, "a", day(1)), (2, "b", day(2)), (3, "c", None)], ITEMS
    )
    items_df.write.parquet(str(tmp_path / "src_items.parquet"))
    (tmp_path / "src_notes.txt").touch()
    source = FolderSource(spark, str(tmp_path), "shop", prefix="src_")
    changed_df = source.read_changed("items", "UPDATED_AT", day(1))
    assert [table.name for table in source.discover().tables] == ["items"]
    assert values(changed_df, "id") == [2]
    assert "GreaterThan(updated_at" in get_physical_plan(changed_df)


def test_metastore_source_excludes_views(spark):
    spark.sql("CREATE DATABASE depot")
    spark.range(2).write.saveAsTable("depot.bins")
    spark.sql("CREATE VIEW depot.first_bin AS SELECT min(id) AS id FROM depot.bins")
    source = MetastoreSource(spark, "depot")
    assert [table.name for table in source.discover().tables] == ["bins"]
    assert values(source.read("bins"), "id") == [0, 1]
    assert source.newest_change("bins", "updated_at") is None


def test_metastore_source_reads_externally_added_files(spark, tmp_path):
    spark.range(1).write.saveAsTable("pallets", path=str(tmp_path / "pallets"))
    source = MetastoreSource(spark, "default")
    assert values(source.read("pallets"), "id") == [0]
    spark.range(1, 2).write.parquet(str(tmp_path / "pallets"), mode="append")
    assert values(source.read("pallets"), "id") == [0, 1]
