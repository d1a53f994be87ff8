"""Test temporal joins against brute-force nested-loop references."""

from itertools import pairwise
from random import Random

from tests.support import day, get_physical_plan, collect_sorted_rows
from tidemark.operators.temporal import as_of_join, interval_join, resolve_overlaps
from tidemark.runtime import create_local_df

INTERVALS_SCHEMA = (
    "key INT, effective_from TIMESTAMP_NTZ, effective_to TIMESTAMP_NTZ, label INT"
)
KEYS = [1, 1, 1, 2, 3, 4, None]


def generate_disjoint_intervals(rng):
    """Generate non-overlapping intervals for each key, including gaps and zero-length intervals."""
    rows = []
    for key, count in [(1, 40), (2, 4), (3, 2), (None, 3)]:
        bounds = sorted(rng.choices(range(60), k=count))
        rows += [
            (key, day(start), day(end))
            for start, end in pairwise(bounds)
            if rng.random() < 0.8
        ]
    return [(*row, label) for label, row in enumerate(rows)]


def generate_overlapping_intervals(rng, count):
    starts = rng.choices(range(60), k=count)
    intervals = [
        (rng.choice(KEYS), day(start), day(start + rng.choice([0, 1, 2, 5, 30])))
        for start in starts
    ]
    return [(*interval, label) for label, interval in enumerate(intervals)]


def get_labels_valid_at(intervals, key, timestamp):
    inputs_not_null = key is not None and timestamp is not None
    return [
        label
        for interval_key, start, end, label in intervals
        if inputs_not_null and interval_key == key and start <= timestamp < end
    ]


def test_as_of_join(any_spark):
    rng = Random(5)
    history = generate_disjoint_intervals(rng)
    facts = [
        (rng.choice(KEYS), rng.choice([None, *map(day, range(-2, 62))]))
        for _ in range(200)
    ]
    facts_df = create_local_df(
        any_spark,
        [(n, *fact) for n, fact in enumerate(facts)],
        "n INT, key INT, at TIMESTAMP_NTZ",
    )
    joined_df = as_of_join(
        facts_df, create_local_df(any_spark, history, INTERVALS_SCHEMA), ["key"], "at"
    )
    expected = [
        (n, next(iter(get_labels_valid_at(history, *fact)), None))
        for n, fact in enumerate(facts)
    ]
    assert collect_sorted_rows(joined_df, "n", "label") == expected
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" not in get_physical_plan(joined_df)


def test_resolve_overlaps_keeps_smallest_label_at_each_timestamp(any_spark):
    intervals = generate_overlapping_intervals(Random(6), 80)
    resolved_df = resolve_overlaps(
        create_local_df(any_spark, intervals, INTERVALS_SCHEMA), ["key"], ["label"]
    )
    resolved_intervals = collect_sorted_rows(
        resolved_df, "key", "effective_from", "effective_to", "label"
    )
    for key in set(KEYS):
        for timestamp in map(day, range(-1, 92)):
            assert (
                get_labels_valid_at(resolved_intervals, key, timestamp)
                == sorted(get_labels_valid_at(intervals, key, timestamp))[:1]
            )


def test_interval_join(any_spark):
    rng = Random(7)
    left_rows = generate_overlapping_intervals(rng, 60)
    right_rows = generate_disjoint_intervals(rng)
    right_df = create_local_df(
        any_spark, right_rows, INTERVALS_SCHEMA
    ).withColumnRenamed("label", "other")
    joined_df = interval_join(
        create_local_df(any_spark, left_rows, INTERVALS_SCHEMA), right_df, ["key"]
    )
    pairs = [
        (left[3], right[3], max(left[1], right[1]), min(left[2], right[2]))
        for left in left_rows
        for right in right_rows
        if left[0] is not None and left[0] == right[0]
    ]
    expected = sorted(pair for pair in pairs if pair[2] < pair[3])
    assert (
        collect_sorted_rows(
            joined_df, "label", "other", "effective_from", "effective_to"
        )
        == expected
    )
