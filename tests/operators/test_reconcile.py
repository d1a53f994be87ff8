"""Test source-to-replica reconciliation against hand-computed results."""

from tests.support import ITEMS, LANDED_ITEMS_SCHEMA, day, item, collect_sorted_rows
from tidemark import TableSpec, build_history
from tidemark.operators import reconcile
from tidemark.operators.history import get_latest_versions
from tidemark.runtime import create_local_df

SOURCE_ROWS = [
    (1, "a", day(2)),
    (2, "edited", day(2)),
    (3, "a", day(3)),
    (4, "a", day(9)),
    (5, "a", day(1)),
    (6, "a", None),
]
LANDED_ROWS = [item(1, "old", 1), *[item(key, "a", 2) for key in (1, 2, 3, 5, 7)]]


def reconcile_inputs(spark):
    landing_df = create_local_df(spark, LANDED_ROWS, LANDED_ITEMS_SCHEMA).drop(
        "is_deleted"
    )
    return (
        create_local_df(spark, SOURCE_ROWS, ITEMS),
        landing_df,
        TableSpec.infer(landing_df.schema),
    )


def test_reconcile_table_reports_counts_and_status(spark):
    source_df, landing_df, spec = reconcile_inputs(spark)
    assert reconcile.reconcile_table(
        source_df, build_history(landing_df, spec), spec
    ).first().asDict() == {
        "common_keys": 4,
        "missing_keys": 2,
        "extra_keys": 1,
        "mismatched_keys": 1,
        "historical_versions": 1,
        "passed": False,
    }


def test_diagnose_drift_identifies_every_cause(spark):
    source_df, landing_df, spec = reconcile_inputs(spark)
    drift_df = reconcile.diagnose_drift(
        source_df,
        get_latest_versions(landing_df, spec),
        spec,
        ["name"],
        watermark=day(3),
    )
    expected = [
        "silent_edit",
        "missed",
        "pending",
        "target_ahead",
        "no_watermark",
        "hard_deleted",
    ]
    assert collect_sorted_rows(drift_df, "id", "cause") == list(
        enumerate(expected, start=2)
    )


def test_compares_rows_only_in_ranges_with_mismatched_digests(spark, monkeypatch):
    original_presence = reconcile.presence
    compared_row_counts = []

    def presence_spy(source_df, target_df, columns):
        compared_row_counts.append(source_df.count() + target_df.count())
        return original_presence(source_df, target_df, columns)

    monkeypatch.setattr(reconcile, "presence", presence_spy)
    target_df = spark.range(-100, 900).selectExpr(
        "id", "CAST(NULL AS STRING) AS a", "'x' AS b"
    )
    swapped_df = target_df.selectExpr(
        "id", "IF(id = -1, b, a) AS a", "IF(id = -1, a, b) AS b"
    )
    source_df = swapped_df.where("id != 555").union(target_df.where("id = 20"))
    assert collect_sorted_rows(
        reconcile.find_mismatched_ranges(
            source_df, target_df, "id", ["a", "b"], [1_000, 10, 1], digest_width=10
        )
    ) == [
        *[(1, -1, 1, 1), (1, 555, 0, 1)],
        *[(10, -1, 10, 10), (10, 55, 9, 10)],
        *[(1_000, -1, 100, 100), (1_000, 0, 899, 900)],
    ]
    assert compared_row_counts == [60]
