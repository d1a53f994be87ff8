"""Tests that approximate results stay within their error bounds and models generalize to holdout periods."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pyarrow.parquet as pq
import pytest

from tests.sales.awkward import write_tables
from tests.support import to_row_multiset, run_sql, collect_sorted_rows
from tidemark.sales import analysis, monitoring
from tidemark.sales.shared_sql import (
    truncate_to_millis,
    union_per_table,
    history,
    key,
    read_time,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.1"
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        size=120 if request.param == "awkward" else 0,
    )


def query_exact_rows(data_dir, query):
    return list(to_row_multiset(run_sql(data_dir, query)).elements())


def sorted_groups(rows):
    """Return the sorted non-null values of the last column, grouped by the other columns."""
    groups = defaultdict(list)
    for *group, value in sorted(row for row in rows if row[-1] is not None):
        groups[tuple(group)].append(value)
    return groups


def assert_near_quantile(sorted_values, value, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value)
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank < max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_key_counts(spark, folder):
    estimates = collect_sorted_rows(monitoring.approx_key_parity(spark, str(folder)))
    assert len(estimates) == 3
    for table, source_rows, landing_rows, *key_counts in estimates:
        source, landing = (
            query_exact_rows(folder, f"SELECT {key(table)} FROM {prefix}_{table}")
            for prefix in ("src", "raw")
        )
        assert (source_rows, landing_rows) == (len(source), len(landing))
        assert key_counts == pytest.approx(
            [len({*source}), len({*landing}), len({*source, *landing})], rel=0.05, abs=2
        )


def test_extract_bounds(spark, folder):
    timestamps = sorted_groups(
        query_exact_rows(
            folder, union_per_table(lambda table: f"SELECT updated_at FROM src_{table}")
        )
    )
    bounds = collect_sorted_rows(monitoring.approx_extract_bounds(spark, str(folder)))
    assert [bound[:2] for bound in bounds] == [
        (table, bound_no) for (table,) in timestamps for bound_no in range(1, 32)
    ]
    for table, bound_no, bound_ts, total_rows in bounds:
        assert total_rows == len(timestamps[table,])
        assert_near_quantile(timestamps[table,], bound_ts, bound_no / 32, 0.005)


def test_lag_percentiles(spark, folder):
    lag_expr = f"floor((epoch_us(ingested_at) - epoch_us({read_time('updated_at')})) / 1000)::BIGINT"
    query = union_per_table(
        lambda table: f"SELECT date_trunc('month', ingested_at)::DATE, {lag_expr} FROM raw_{table}"
    )
    lags = sorted_groups(query_exact_rows(folder, query))
    estimates = collect_sorted_rows(
        monitoring.approx_lag_percentiles(spark, str(folder))
    )
    assert [row[:3] for row in estimates] == [
        (*group, percentile) for group in lags for percentile in (50, 90, 99)
    ]
    for table, month, percentile, lag_millis, delivery_count in estimates:
        assert delivery_count == len(lags[table, month])
        assert_near_quantile(lags[table, month], lag_millis, percentile / 100, 0.002)


def test_hot_keys(spark, folder):
    hot_keys = collect_sorted_rows(monitoring.approx_hot_keys(spark, str(folder)))
    for table in ("customers", "orders"):
        counts = Counter(
            query_exact_rows(
                folder,
                f"SELECT customer_id FROM raw_{table} WHERE customer_id IS NOT NULL",
            )
        )
        total, estimates = counts.total(), {
            (row[1],): row[2:] for row in hot_keys if row[0] == table
        }
        assert {
            customer for customer, count in counts.items() if count >= 0.01 * total
        } <= set(estimates)
        for customer, (estimated_rows, total_rows) in estimates.items():
            assert total_rows == total and counts[customer] >= 0.005 * total
            assert estimated_rows == pytest.approx(counts[customer], abs=0.005 * total)


def test_missing_changes(spark, folder):
    query = f"""SELECT order_id, {truncate_to_millis("updated_at")} FROM src_orders WHERE updated_at IS NOT NULL
        EXCEPT SELECT order_id, {truncate_to_millis(read_time("updated_at"))} FROM raw_orders"""
    missing = set(query_exact_rows(folder, query))
    reported = collect_sorted_rows(
        monitoring.approx_missing_changes(spark, str(folder))
    )
    assert len(set(reported)) == len(reported) and set(reported) <= missing
    assert len(missing) - len(reported) <= max(0.01 * len(missing), 1)


def test_volume_forecast_error_is_within_tolerance_of_weekly_mean_baseline(
    spark, folder
):
    counts = Counter(
        hour
        for (hour,) in query_exact_rows(
            folder, "SELECT date_trunc('hour', ingested_at) FROM raw_orders"
        )
    )
    hours = [
        datetime(2025, 1, 2) + timedelta(hours=offset) for offset in range(166 * 24)
    ]
    train_hours = hours[:-336]
    holdout_hours = hours[-336:]
    weekly_counts = sorted_groups(
        (hour.weekday(), hour.hour, counts[hour]) for hour in train_hours
    )
    baseline_error = sum(
        abs(counts[hour] - mean(weekly_counts[hour.weekday(), hour.hour]))
        for hour in holdout_hours
    )

    forecast = collect_sorted_rows(monitoring.load_volume_model(spark, str(folder)))
    assert [row[:2] for row in forecast] == [
        (hour, counts[hour]) for hour in holdout_hours
    ]
    assert (
        sum(abs(actual - expected) for _, actual, expected, _ in forecast)
        <= 1 + 1.1 * baseline_error
    )
    assert all(
        is_low == (expected >= 5 and actual < expected / 4)
        for _, actual, expected, is_low in forecast
    )


def compute_roc_auc(predictions):
    negatives = sorted(score for label, score in predictions if not label)
    ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for label, score in predictions
        if label
    ]
    return sum(ranks) / (2 * len(ranks) * len(negatives))


SCORING_CUTOFF = "TIMESTAMP '2025-04-15'"


def test_deletion_risk_holdout_auc_is_within_tolerance_of_revenue_baseline(
    spark, folder
):
    query = f"""
        SELECT customer_id, bool_or(is_deleted AND NOT known AND effective_from <= {SCORING_CUTOFF} + INTERVAL 60 DAY),
               coalesce(-(last(annual_revenue ORDER BY version) FILTER (known))::DOUBLE, '-inf')
        FROM (SELECT *, effective_from <= {SCORING_CUTOFF} AS known FROM {history("customers")})
        GROUP BY 1 HAVING NOT last(is_deleted ORDER BY version) FILTER (known)"""
    baseline = sorted(query_exact_rows(folder, query))
    predictions = collect_sorted_rows(
        analysis.customer_deletion_risk(spark, str(folder))
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    assert all(0 <= risk <= 1 for *_, risk in predictions)
    if sum(label for _, label, _ in baseline) >= 30:
        assert (
            compute_roc_auc([row[1:] for row in predictions])
            >= compute_roc_auc([row[1:] for row in baseline]) - 0.01
        )


def test_models_do_not_leak_future_data(spark, data_root, tmp_path):
    full_data_dir = data_root / "sf0.01"
    cutoff_predicates = {
        "raw_customers": f"{read_time('updated_at')} <= {SCORING_CUTOFF}",
        "raw_orders": "ingested_at < TIMESTAMP '2025-06-03'",
    }
    for table, predicate in cutoff_predicates.items():
        pq.write_table(
            run_sql(full_data_dir, f"FROM {table} WHERE {predicate}"),
            tmp_path / f"{table}.parquet",
        )
    for job, columns in [
        (analysis.customer_deletion_risk, ["customer_id", "risk"]),
        (monitoring.load_volume_model, ["hour_start", "expected_rows"]),
    ]:
        assert collect_sorted_rows(
            job(spark, str(tmp_path)), *columns
        ) == collect_sorted_rows(job(spark, str(full_data_dir)), *columns)
