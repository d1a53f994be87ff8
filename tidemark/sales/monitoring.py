"""Ingestion monitoring for the sales schema: lag, outages, late-arriving data and low-cost estimates for every run."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import TARGET_LAG
from tidemark.operators import arrival, sketches
from tidemark.operators.forecast import hourly_volume_alerts
from tidemark.sales.tables import CUSTOMERS, ORDERS, SPECS, SalesData, key_as_row_key

_EXTRACT_SLICES = 32
_LAG_PERCENT_LEVELS = (50, 90, 99)
_HOT_KEY_SHARE = 0.01
_OVERLAP_CHOICES = (
    timedelta(minutes=5),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=30),
)


def replication_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily replication lag per table against the five-minute target."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: arrival.compute_daily_lag(
            data.landing(table), SPECS[table], TARGET_LAG
        )
    )


def overlap_window_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate watermark overlap windows per table by how many past changes each would have missed."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: arrival.compute_overlap_coverage(
            data.landing(table), SPECS[table], _OVERLAP_CHOICES
        )
    )


def ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages per table: ingestion gaps of over an hour during which changes waited over ten minutes."""
    data = SalesData(spark, data_dir)

    def get_deliveries(table: str) -> DataFrame:
        deliveries_df = arrival.deliveries(data.landing(table), SPECS[table])
        return deliveries_df.selectExpr(
            key_as_row_key(table), "changed_at", "ingested_at"
        )

    return arrival.find_ingestion_stalls(
        data.per_table(get_deliveries), timedelta(minutes=60), timedelta(minutes=10)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer versions that arrived after a newer version and changed the history retroactively."""
    return arrival.find_late_versions(
        SalesData(spark, data_dir).landing("customers"), CUSTOMERS
    )


def restated_by_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose state as of 10 April 2025 was restated by late-arriving changes."""
    landing_df = SalesData(spark, data_dir).landing("orders")
    return arrival.find_restatements(
        landing_df, ORDERS, ["order_status", "total_amount"], datetime(2025, 4, 10)
    ).selectExpr(
        "order_id",
        "known.effective_from AS known_from",
        "known.order_status AS known_status",
        "known.total_amount AS known_amount",
        "actual.effective_from AS true_from",
        "actual.order_status AS true_status",
        "actual.total_amount AS true_amount",
    )


def orders_ahead_of_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were ingested before their customer, or whose customer was never ingested."""
    data = SalesData(spark, data_dir)
    early_orders_df = arrival.find_early_references(
        data.landing("orders"), "order_id", data.landing("customers"), "customer_id"
    )
    return early_orders_df.withColumnsRenamed(
        {"child_landed": "order_landed", "parent_landed": "customer_landed"}
    )


def load_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of hourly order ingestion volume and flag hours far below it over two weeks in June."""
    landing_df = SalesData(spark, data_dir).landing("orders")
    return hourly_volume_alerts(
        landing_df, datetime(2025, 1, 2), datetime(2025, 6, 3), check_days=14
    )


def approx_key_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's distinct key count in source, landing and their intersection, without shuffling keys."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: sketches.estimate_key_overlap(
            data.source(table), data.landing(table), SPECS[table].keys
        )
    )


def approx_extract_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the watermark bounds that split each source table into 32 even partitions for parallel extraction."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: sketches.watermark_cuts(
            data.source(table), "updated_at", _EXTRACT_SLICES
        )
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 replication lag per table and month."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: sketches.monthly_lag_percentiles(
            data.landing(table), SPECS[table], _LAG_PERCENT_LEVELS
        )
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys: customers that account for at least 1% of the customer or order landing rows."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: sketches.frequent_keys(
            data.landing(table), "customer_id", _HOT_KEY_SHARE
        ),
        ("customers", "orders"),
    )


def approx_missing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of the ingested order changes and check the source against it for missing changes."""
    data = SalesData(spark, data_dir)
    sketch_df = sketches.summarize_changes(
        data.landing("orders"), ORDERS.keys, "updated_at"
    )
    stored_sketch_df = data.new_warehouse().publish("landed_order_changes", sketch_df)
    missing_df = sketches.changes_missing_from(
        stored_sketch_df, data.source("orders"), ORDERS.keys, "updated_at"
    )
    return missing_df.withColumnRenamed("changed_at", "updated_at")
