"""Test that salted and broadcast joins return the same rows as a plain join."""

import pytest
from pyspark.sql.functions import desc, expr

from tests.support import get_physical_plan, collect_sorted_rows, values
from tidemark.operators.skew import (
    fan_out,
    first_row_per_key,
    null_safe_join,
    salt_hot_keys,
    salted_join,
)


def join_inputs(spark):
    """Return a skewed DataFrame with hot keys 1 and null, and a lookup DataFrame with a narrower join key type."""
    skewed_df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    return skewed_df, spark.range(0, 60).selectExpr(
        "CAST(nullif(id, 0) AS INT) AS key", "-id AS label"
    )


def reference_join(left_df, right_df, how):
    return left_df.join(
        right_df.withColumnRenamed("key", "other"), expr("key <=> other"), how
    ).drop("other")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_reference_join(any_spark, how):
    skewed_df, lookup_df = join_inputs(any_spark)
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, ["key"], how, null_safe=True)
    ) == collect_sorted_rows(reference_join(skewed_df, lookup_df, how))


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_null_safe_join_matches_reference_join(spark_at_scale, how):
    skewed_df, lookup_df = join_inputs(spark_at_scale)
    assert collect_sorted_rows(
        null_safe_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(reference_join(skewed_df, lookup_df, how))


def test_broadcasts_only_when_lookup_is_known_to_be_small(spark, spark_at_scale):
    assert "BroadcastHashJoin" in get_physical_plan(
        salted_join(*join_inputs(spark), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        salted_join(*join_inputs(spark_at_scale), ["key"])
    )


def test_salting_distributes_hot_keys(spark_at_scale):
    salted_df, _, join_keys = salt_hot_keys(*join_inputs(spark_at_scale), ["key"])
    assert values(salted_df.groupBy(*join_keys).count(), "max(count)")[0] < 60


def test_first_row_per_key_reduces_before_shuffle(spark):
    latest_df = first_row_per_key(join_inputs(spark)[0], ["key"], [desc("id")])
    plan = get_physical_plan(latest_df)
    assert plan.index("Exchange") < plan.index("Partial")
    assert collect_sorted_rows(latest_df)[:2] == [(None, 599), (1, 597)]


def test_fan_out_expands_long_and_skips_empty_ranges(any_spark):
    ranges_df = any_spark.sql("VALUES (1, 10000), (5, 4) AS ranges(low, high)")
    assert values(fan_out(ranges_df, "low", "high", "number"), "number") == list(
        range(1, 10_001)
    )
