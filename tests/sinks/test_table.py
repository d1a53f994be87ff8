"""Tests for stored tables, which commit each write atomically."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support import day, get_physical_plan, collect_sorted_rows, values
from tidemark.files import VersionedDocument, escape_table_name, table_name
from tidemark.operators.widening import widen_schema
from tidemark.runtime import create_local_df
from tidemark.scratch import find_stale_scratch_tables, materialize, scratch_scope
from tidemark.sinks.layout import REMOVED_COLUMN, DailyLayout, upsert
from tidemark.sinks.table import ProgressMarker


@pytest.fixture
def table(warehouse):
    return warehouse.output("numbers")


def test_reads_are_snapshot_isolated(spark, table):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(10, 12))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == (
        [0, 1, 2],
        [10, 11],
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "IF(id = 99, raise_error('lost'), id) AS id"
            )
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_append_with_progress_marker_is_idempotent_after_compaction(spark, table):
    table.append(spark.range(2), ProgressMarker("feed", 1))
    table.compact(table.read())
    table.append(spark.range(2), ProgressMarker("feed", 1))
    table.append(spark.range(1), ProgressMarker("feed", 2))
    assert values(table.read(), "id") == [0, 0, 1]


def test_added_column_is_null_for_existing_rows(spark, table):
    table.append(spark.range(1))
    for _ in range(2):
        table.alter(
            widen_schema(table.schema, StructType.fromDDL("ID BIGINT, grade STRING"))
        )
    table.append(spark.range(1, 2).selectExpr("'A' AS grade", "id"))
    assert collect_sorted_rows(table.read()) == [(0, None), (1, "A")]
    assert table.revision == 3


def test_adopted_files_are_read_in_place_and_not_modified(spark, table, tmp_path):
    external_dir = tmp_path / "existing"
    spark.range(2).write.parquet(str(external_dir))
    original_files = sorted(external_dir.iterdir())
    table.adopt(str(external_dir), spark.range(0).schema)
    table.append(spark.range(5, 6))
    assert (values(table.read(), "id"), values(table.appended_since(1), "id")) == (
        [0, 1, 5],
        [5],
    )
    table.replace(spark.range(1))
    assert sorted(external_dir.iterdir()) == original_files
    assert all(path.startswith(table.path) for path in table.superseded_paths())


def test_numeric_widening_avoids_rewrite_and_string_cast_preserves_precision(
    spark, table
):
    timestamp = day(1) + timedelta(microseconds=1)
    narrow_schema = "n SMALLINT, price DECIMAL(4, 2), at TIMESTAMP_NTZ"
    table.append(
        create_local_df(spark, [(7, Decimal("1.25"), timestamp)], narrow_schema)
    )
    original_files = table.read().inputFiles()
    table.alter(StructType.fromDDL("n DOUBLE, price DECIMAL(21, 4), at TIMESTAMP_NTZ"))
    assert collect_sorted_rows(table.read().where("n = 7 AND price = 1.25")) == [
        (7.0, Decimal("1.2500"), timestamp)
    ]
    assert table.read().inputFiles() == original_files
    table.alter(StructType.fromDDL("n DOUBLE, price DECIMAL(21, 4), at STRING"))
    assert values(table.read(), "at") == ["2025-01-02 00:00:00.000001"]


def test_upserts_match_dict_reference_model(any_spark, table):
    table.spark, expected = any_spark, {}
    for batch in [
        {1: "a", 2: "a", None: "a"},
        {1: "b", 3: "b"},
        {1: None, None: "c"},
        {1: "d", 9: None},
        {3: None},
    ]:
        changes_df = create_local_df(any_spark, batch.items(), "id INT, name STRING")
        upsert(
            table,
            changes_df.selectExpr("*", f"name IS NULL AS {REMOVED_COLUMN}"),
            ["id"],
        )
        expected = {key: name for key, name in (expected | batch).items() if name}
        actual = collect_sorted_rows(table.read())
        assert dict(actual) == expected and len(actual) == len(expected)


@pytest.mark.parametrize("key", ["id * id", "md5(CAST(id AS STRING))"])
def test_upsert_rewrites_only_affected_partitions_and_read_uses_single_scan(
    ranged_spark, table, key
):
    def make_df(row_count, name):
        return materialize(
            ranged_spark.range(row_count).selectExpr(
                f"{key} AS key", f"sha1(concat('{name}', id)) AS name"
            )
        )

    table.spark = ranged_spark
    upsert(table, make_df(10, "first"), ["key"])
    upsert(table, make_df(4_000, "second"), ["key"])
    partitions = table.partitions()
    revision = table.revision
    upsert(table, make_df(1, "third"), ["key"])
    assert (
        len(partitions) > 2
        and table.partitions() == partitions
        and len(table.partitions(after=revision)) == 1
    )
    assert dict(collect_sorted_rows(table.read())) == dict(
        collect_sorted_rows(make_df(4_000, "second"))
        + collect_sorted_rows(make_df(1, "third"))
    )
    assert table.read().count() == 4_000
    plan = get_physical_plan(table.read())
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    assert not any(
        path in file
        for path in table.superseded_paths()
        for file in table.read().inputFiles()
    )
    assert sum("_last_key" in path for path in table.superseded_paths()) == 1


def test_empty_append_records_progress_marker_without_data_directory(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1).where("id < 0"), ProgressMarker("feed", 1))
    assert (
        table.covers(ProgressMarker("feed", 1))
        and len(list(Path(table.path, "data").iterdir())) == 1
    )


def test_daily_partitions_are_pruned_and_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("tidemark.sinks.table.MAX_FOLDERS_PER_PARTITION", 2)
    layout = DailyLayout("at")
    for days in ([0, 9], [1, 9], [2, 9]):
        table.append(
            layout.place(
                table, create_local_df(spark, zip(map(day, days)), "at TIMESTAMP_NTZ")
            )
        )
    pruned_df = table.read(
        layout.holding(
            table,
            create_local_df(spark, [(day(-20_000),), (day(9.5),)], "at TIMESTAMP_NTZ"),
        )
    )
    assert (values(pruned_df, "at"), len(pruned_df.inputFiles())) == ([day(9)] * 3, 1)


def test_remove_rewrites_only_loads_with_matching_rows(spark, table):
    table.append(spark.range(3))
    unaffected_files = set(table.read().inputFiles())
    table.append(spark.range(3, 6).selectExpr("nullif(id, 5) AS id"))
    assert [table.remove("id = 4"), table.remove("id = 4")] == [True, False]
    assert values(table.read(), "id") == [None, 0, 1, 2, 3] and unaffected_files < set(
        table.read().inputFiles()
    )


def test_superseded_paths_exclude_active_files(spark, table):
    table.append(spark.range(1))
    table.replace(spark.range(2))
    table.append(spark.range(3))
    superseded = table.superseded_paths()
    assert sum("/data/" in path for path in superseded) == 1
    assert not any(
        path in file for path in superseded for file in table.read().inputFiles()
    )


def test_conflicting_commit_to_same_revision_fails(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    document.add(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        document.add(1, {"writer": "second"})
    assert document.latest() == (1, {"writer": "first"})


def test_finds_latest_revision_across_directories(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    for revision in (999, 1_000, 1_001):
        document.add(revision, {})
    (tmp_path / "000000002").mkdir()
    assert (document.latest(), len(document.superseded())) == ((1_001, {}), 2)


@pytest.mark.parametrize("name", ["ORDERS", "../UP", "_HIDDEN", "A-2F-B", "Ü *{X}"])
def test_escaped_table_name_round_trips_and_is_safe_directory_name(name):
    dir_name = escape_table_name(name)
    assert table_name(dir_name) == name
    assert dir_name.replace("-", "").replace(
        "_", ""
    ).isalnum() and not dir_name.startswith("_")


def test_scratch_tables_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dir = get_data_dir(materialize(spark.range(1)))
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert f"file:{unscoped_dir}" in find_stale_scratch_tables(
        spark, timedelta(seconds=-1)
    ) and not find_stale_scratch_tables(spark)
