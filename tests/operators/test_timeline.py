"""Test that timeline window measures match a sequential per-key reference, regardless of how keys are sliced."""

from itertools import groupby
from random import Random

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, values
from tidemark.operators import timeline
from tidemark.operators.timeline import Timeline
from tidemark.runtime import create_local_df

MEASURES = {
    "place": timeline.position(),
    "size": timeline.row_count(),
    "total": timeline.running_sum("step"),
    "least": timeline.running_min("value"),
    "greatest": timeline.running_max("value"),
    "known": timeline.last_non_null("value"),
    "before": timeline.lag_value("step"),
    "after": timeline.lead_value("step"),
    "last": timeline.final("step"),
}


def compute_expected_measures(rows):
    """Yield each row of a single key with its expected ``MEASURES`` values appended."""
    steps = [step for _, step, _ in rows]
    seen_values = []
    for index, row in enumerate(rows):
        seen_values += [] if row[2] is None else [row[2]]
        running_stats = (
            (min(seen_values), max(seen_values), seen_values[-1])
            if seen_values
            else (None, None, None)
        )
        lag_and_lead = [None, *steps][index], [*steps, None][index + 1]
        yield (
            *row,
            index + 1,
            len(rows),
            sum(steps[: index + 1]),
            *running_stats,
            *lag_and_lead,
            steps[-1],
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_match_sequential_reference(any_spark, keys):
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"k{step % 40}"]),
            step,
            rng.randrange(100) if step % 23 == 22 else None,
        )
        for step in range(300)
    ]
    df = create_local_df(
        any_spark, rng.sample(rows, len(rows)), "key STRING, step INT, value INT"
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = {
        row
        for _, group in groupby(sorted(rows, key=get_group_key), get_group_key)
        for row in compute_expected_measures(list(group))
    }
    actual = collect_sorted_rows(
        Timeline.of(df, keys, ["step"]).measure(**MEASURES).rows
    )
    assert len(actual) == len(rows) and set(actual) == expected


def test_duplicate_rows_are_split_across_slices_and_numbered_consecutively(
    spark_at_scale,
):
    df = spark_at_scale.range(400).selectExpr("1 AS key", "IF(id < 300, 0, id) AS step")
    skewed_timeline = Timeline.of(df, ["key"], ["step"])
    assert max(values(skewed_timeline.sliced.groupBy("_slice").count(), "count")) < 40
    assert values(
        skewed_timeline.measure(place=timeline.position()).rows, "place"
    ) == list(range(1, 401))


def test_hot_key_is_split_into_small_slices(any_spark):
    df = any_spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id AS step"
    )
    slice_sizes_df = (
        Timeline.of(df, ["key"], ["step"]).sliced.groupBy("key", "_slice").count()
    )
    assert values(slice_sizes_df, "max(count)")[0] < 30_000 / 16


def test_keyless_timeline_avoids_single_partition_sort(spark_at_scale):
    numbered_df = (
        Timeline.of(spark_at_scale.range(1_000), [], ["id"])
        .measure(place=timeline.position())
        .rows
    )
    window_node = next(
        line
        for line in get_physical_plan(numbered_df).splitlines()
        if "Window [" in line
    )
    assert "windowspecdefinition(_slice" in window_node
