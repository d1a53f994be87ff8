"""Test building SCD Type 2 history from landing table rows."""

from datetime import datetime
from hashlib import md5
from random import Random

import pytest
from pyspark.sql.types import LongType

from tests.support import (
    LANDED_ITEMS_SCHEMA,
    day,
    item,
    get_physical_plan,
    collect_sorted_rows,
    values,
)
from tidemark import TableSpec, build_history, current_state
from tidemark.model import OPEN_END_TIMESTAMP, build_schema
from tidemark.operators.history import (
    compute_history_upserts,
    current_state_from_history,
)
from tidemark.operators.landing import compact, rejected_rows
from tidemark.runtime import create_local_df
from tidemark.scratch import materialize

HISTORY_COLUMNS = (
    "id",
    "version",
    "name",
    "effective_from",
    "effective_to",
    "is_current",
)


def landed(spark, rows, **spec_options):
    landing_df = create_local_df(spark, rows, LANDED_ITEMS_SCHEMA)
    return landing_df, TableSpec.infer(landing_df.schema, **spec_options)


def collect_by_version(history_df):
    return {(row.id, row.version): row for row in history_df.collect()}


def generate_random_items(count, seed):
    """Generate rows with a hot key, timestamp ties, duplicates, soft deletes, invalid flags, and null or empty names."""
    choice = Random(seed).choice
    keys = [1, 1, 1, *range(2, 8)]
    names = ["a", "b", "", None]
    delete_flags = [None, None, "true", "?"]
    return [
        item(
            choice(keys),
            choice(names),
            choice(range(9)),
            choice(delete_flags),
            choice(range(9)),
        )
        for _ in range(count)
    ]


def test_builds_history_per_key_regardless_of_arrival_order(spark):
    rows = [
        item(1, "c", 3),
        item(2, "x", 1),
        item(1, "a", 1),
        item(1, "a", 1, landed=200),
        item(1, "b", 2),
    ]
    assert collect_sorted_rows(
        build_history(*landed(spark, rows)), *HISTORY_COLUMNS
    ) == [
        (1, 1, "a", day(1), day(2), False),
        (1, 2, "b", day(2), day(3), False),
        (1, 3, "c", day(3), OPEN_END_TIMESTAMP, True),
        (2, 1, "x", day(1), OPEN_END_TIMESTAMP, True),
    ]


def test_timestamp_only_updates_and_reverts_create_versions(spark):
    rows = [item(1, "a", 1), item(1, "a", 2), item(1, "b", 3), item(1, "a", 4)]
    assert values(build_history(*landed(spark, rows)), "version") == [1, 2, 3, 4]


def test_timestamp_ties_are_broken_by_hash_of_raw_values(spark):
    rows = [(1, name, "2025-01-01", None, None) for name in "abc"]
    hashes = sorted(md5(f"1|{name}|2025-01-01|".encode()).hexdigest() for name in "abc")
    assert collect_sorted_rows(
        build_history(*landed(spark, rows)), "version", "row_hash"
    ) == list(enumerate(hashes, start=1))


def test_timestamp_hash_is_independent_of_time_zone(any_spark):
    df = any_spark.sql("SELECT 1 AS id, timestamp_seconds(0) AS updated_at")
    expected = md5(b"1|1970-01-01 00:00:00+00:00").hexdigest(), datetime(1970, 1, 1)
    assert collect_sorted_rows(
        build_history(df, TableSpec.infer(df.schema)), "row_hash", "effective_from"
    ) == [expected]


def test_string_keys_are_cast_before_versioning(spark):
    df = create_local_df(
        spark,
        [("07", "1", None), ("7", "2", "y")],
        "ID STRING, UPDATED_AT STRING, IS_DELETED STRING",
    )
    spec = TableSpec.infer(df.schema, types=build_schema(ID=LongType()))
    assert collect_sorted_rows(
        build_history(df, spec), "ID", "version", "is_deleted"
    ) == [(7, 1, False), (7, 2, True)]


def test_hash_collisions_keep_smallest_row_unless_exact_hash_is_enabled(spark):
    rows = [
        (1, "a|b", "c", "1"),
        (1, "a", "b|c", "1"),
        (2, "", "x", "1"),
        (2, None, "x", "1"),
    ]
    df = create_local_df(
        spark, rows, "id INT, `first.name` STRING, `order` STRING, updated_at STRING"
    )
    history_df = build_history(df, TableSpec.infer(df.schema))
    assert collect_sorted_rows(history_df, "id", "`first.name`", "`order`") == [
        (1, "a", "b|c"),
        (2, None, "x"),
    ]
    exact_history_df = build_history(
        df.union(df), TableSpec.infer(df.schema, exact_hash=True)
    )
    assert values(exact_history_df, "id") == [1, 1, 2, 2]


def test_soft_delete_is_kept_in_history_and_excluded_from_current_state(spark):
    rows = [
        item(1, "a", 1),
        item(1, "a", 2, "Yes"),
        item(2, "b", 1, "t"),
        item(2, "back", 2, "0"),
    ]
    history_df = build_history(*landed(spark, rows))
    assert collect_sorted_rows(
        history_df.where("is_current"), "id", "version", "is_deleted"
    ) == [(1, 2, True), (2, 2, False)]
    assert collect_sorted_rows(current_state(*landed(spark, rows))) == [
        (2, "back", day(2))
    ]


def test_invalid_rows_are_rejected_with_reason(spark):
    # The malformed values are synthetic test data.
    rows = [
        (1, "a", None, "?", None),
        (2, "a", "", None, None),
        (3, "a", "5", "?", None),
        (4, "a", "5", None, None),
    ]
    assert collect_sorted_rows(
        rejected_rows(*landed(spark, rows)), "id", "reject_reason", "reject_text"
    ) == [
        (1, "null_watermark", None),
        (2, "bad_watermark", ""),
        (3, "bad_delete_flag", "?"),
    ]
    assert collect_sorted_rows(
        build_history(*landed(spark, rows)), "id", "updated_at"
    ) == [(4, datetime(1970, 1, 1, 0, 0, 0, 5000))]


def test_effective_from_uses_first_ingestion_time_without_watermark(spark):
    rows = [
        (1, name, None, None, day(ingestion_day))
        for ingestion_day, name in enumerate("aaba")
    ]
    assert collect_sorted_rows(
        build_history(*landed(spark, rows, watermark=None)), *HISTORY_COLUMNS
    ) == [
        (1, 1, "a", day(0), day(2), False),
        (1, 2, "b", day(2), OPEN_END_TIMESTAMP, True),
    ]


def test_keyless_table_forms_single_version_chain(any_spark):
    history_df = build_history(
        *landed(any_spark, [item(i % 7, "a", i) for i in range(50)], keys=[])
    )
    expected_end_times = [*map(day, range(1, 50)), OPEN_END_TIMESTAMP]
    assert collect_sorted_rows(history_df, "version", "effective_to") == list(
        enumerate(expected_end_times, start=1)
    )


def test_current_state_and_compaction_are_consistent_with_full_history(any_spark):
    landing_df, spec = landed(any_spark, generate_random_items(150, seed=1))
    history_df = materialize(build_history(landing_df, spec))
    assert collect_sorted_rows(current_state(landing_df, spec)) == collect_sorted_rows(
        current_state_from_history(history_df, spec)
    )
    assert collect_sorted_rows(
        build_history(compact(landing_df, spec).select(landing_df.columns), spec)
    ) == collect_sorted_rows(history_df)


@pytest.mark.parametrize("watermark", ["updated_at", None])
def test_incremental_upsert_matches_full_rebuild(any_spark, watermark):
    old_rows = generate_random_items(90, seed=2)
    new_rows = generate_random_items(20, seed=3)
    batch_df, spec = landed(any_spark, new_rows, watermark=watermark)
    existing_df = materialize(
        build_history(*landed(any_spark, old_rows, watermark=watermark))
    )
    upserted = collect_by_version(existing_df) | collect_by_version(
        compute_history_upserts(existing_df, batch_df, spec)
    )
    assert upserted == collect_by_version(
        build_history(*landed(any_spark, old_rows + new_rows, watermark=watermark))
    )


def test_in_order_change_updates_one_existing_version_and_redelivery_is_noop(spark):
    rows = [item(key, "a", change_day) for key in (1, 2) for change_day in range(20)]
    existing_df = build_history(*landed(spark, rows))
    upserts_df = compute_history_upserts(
        existing_df, *landed(spark, [item(1, "b", 30), item(2, "a", 5)])
    )
    assert collect_sorted_rows(upserts_df, "id", "version", "is_current") == [
        (1, 20, False),
        (1, 21, True),
    ]


def test_sliced_history_is_deterministic_after_shuffle_output_loss(spark_at_scale):
    history_df = build_history(
        *landed(spark_at_scale, generate_random_items(150, seed=5))
    )
    expected = collect_by_version(history_df)
    spark_env = spark_at_scale._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_by_version(history_df) == expected


def test_history_uses_one_shuffle_and_one_sort_and_prunes_ingestion_columns(spark):
    landing_df, spec = landed(spark, generate_random_items(20, seed=4))
    plan = get_physical_plan(build_history(materialize(landing_df), spec))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "ingested_at" not in plan and "Python" not in plan
