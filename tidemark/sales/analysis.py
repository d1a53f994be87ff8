"""Analyses of the sales history tables: point-in-time queries, change tracking and derived reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemark.functions.enrichment import revenue_tier
from tidemark.operators import changes
from tidemark.operators.identity import find_linked_groups
from tidemark.operators.risk import predict_deletion_risk
from tidemark.operators.temporal import (
    as_of_join,
    compute_daily_totals,
    interval_join,
    resolve_overlaps,
    get_snapshots_as_of,
)
from tidemark.operators.versions import deduplicate_rows, get_usable_rows
from tidemark.sales.tables import CUSTOMER_VALUES, CUSTOMERS, PRODUCTS, STOCK, SalesData
from tidemark.scratch import materialize

_INTERVAL = ("effective_from", "effective_to")
_MONTH_STARTS = [datetime(2025, month, 1) for month in range(2, 8)]
_BULK_INSERT_CUSTOMERS = 3
_TIER = f"IF(is_deleted, 'DELETED', {revenue_tier('annual_revenue')})"


def _money_sum(amount_expr: str) -> str:
    return f"CAST(coalesce(sum({amount_expr}), 0) AS DECIMAL(38, 2))"


def customers_as_of_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time customer snapshots for the start of each month from February to July 2025."""
    history_df = SalesData(spark, data_dir).history("customers")
    return get_snapshots_as_of(history_df, _MONTH_STARTS).select(
        "as_of", "customer_id", "version", *CUSTOMER_VALUES
    )


def daily_live_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-deleted customers and sum their revenue per region for every day of the first half of 2025."""
    history_df = SalesData(spark, data_dir).history("customers")
    return compute_daily_totals(
        history_df, date(2025, 1, 1), date(2025, 6, 30), "region", "annual_revenue"
    ).selectExpr(
        "as_of_date",
        "region",
        "live AS customers",
        "CAST(total AS DECIMAL(38, 2)) AS total_revenue",
    )


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version that was valid at order time."""
    data = SalesData(spark, data_dir)
    orders_df = data.current("orders").select(
        "order_id", "customer_id", "order_date", "total_amount"
    )
    customers_df = data.history("customers").selectExpr(
        "customer_id",
        *_INTERVAL,
        "version AS customer_version",
        "industry",
        "region",
        "is_deleted AS customer_deleted",
    )
    return as_of_join(orders_df, customers_df, CUSTOMERS.keys, "order_date")


def revenue_by_tier_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and amounts by the customer's revenue tier at order time and current tier."""
    data = SalesData(spark, data_dir)
    orders_df = data.current("orders").select(
        "order_id", "customer_id", "order_date", "total_amount"
    )
    tiers_df = data.history("customers").selectExpr(
        "customer_id", *_INTERVAL, "is_current", f"{_TIER} AS tier"
    )
    materialized_df = materialize(tiers_df)
    tier_history_df = materialized_df.selectExpr(
        "customer_id", *_INTERVAL, "tier AS tier_then"
    )
    current_tiers_df = materialized_df.where("is_current").selectExpr(
        "customer_id", "tier AS tier_now"
    )
    # Pre-aggregate per customer so the hot key (the house account) has only a few rows in the second join.
    customer_totals_df = (
        as_of_join(orders_df, tier_history_df, CUSTOMERS.keys, "order_date")
        .groupBy("customer_id", "tier_then")
        .agg(expr("count(*) AS orders"), expr("sum(total_amount) AS amount"))
    )
    return (
        customer_totals_df.join(current_tiers_df, "customer_id", "left")
        .fillna("UNKNOWN", ["tier_then", "tier_now"])
        .groupBy("tier_then", "tier_now")
        .agg(
            expr("sum(orders) AS orders"),
            expr("count(customer_id) AS customers"),
            expr(f"{_money_sum('amount')} AS amount"),
        )
    )


def product_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the margin per month and category, using the product cost that was valid on each order date.

    The join key is the product name, which is not unique; ties resolve to the lowest product id.
    """
    data = SalesData(spark, data_dir)
    named_df = data.history("products").where("product_name != ''")
    products_df = resolve_overlaps(
        named_df, ["product_name"], ["product_id", "category", "cost_price"]
    ).drop("product_id")
    orders_df = data.current("orders").select(
        "order_id", "product_name", "order_date", "quantity", "total_amount"
    )
    is_costed = (
        "total_amount IS NOT NULL AND quantity IS NOT NULL AND cost_price IS NOT NULL"
    )
    return (
        as_of_join(
            orders_df.where("order_date IS NOT NULL"),
            products_df,
            ["product_name"],
            "order_date",
        )
        .groupBy(
            expr("trunc(CAST(order_date AS DATE), 'month') AS order_month"), "category"
        )
        .agg(
            expr("count(*) AS orders"),
            expr(f"count_if({is_costed}) AS costed_orders"),
            expr(f"{_money_sum(f'IF({is_costed}, total_amount, 0)')} AS revenue"),
            expr(f"{_money_sum(f'IF({is_costed}, quantity * cost_price, 0)')} AS cost"),
        )
        .selectExpr("*", "CAST(revenue - cost AS DECIMAL(38, 2)) AS margin")
    )


def stock_value_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock value per product and site for each interval with a constant stock level and cost."""
    data = SalesData(spark, data_dir)
    stock_df = data.history("stock").selectExpr(
        *STOCK.keys,
        *_INTERVAL,
        "on_hand",
        "version AS stock_version",
        "is_current AS stock_is_current",
    )
    costs_df = data.history("products").selectExpr(
        *PRODUCTS.keys,
        *_INTERVAL,
        "cost_price",
        "version AS product_version",
        "is_current AS cost_is_current",
    )
    return interval_join(stock_df, costs_df, PRODUCTS.keys).selectExpr(
        *STOCK.keys,
        "stock_version",
        "product_version",
        "effective_from AS valid_from",
        "IF(stock_is_current AND cost_is_current, NULL, effective_to) AS valid_until",
        "on_hand",
        "cost_price",
        "CAST(on_hand * cost_price AS DECIMAL(38, 2)) AS stock_value",
    )


def customer_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit log of customer changes, with timestamps and old and new values."""
    log_df = changes.get_column_changes(
        SalesData(spark, data_dir).timeline("customers"),
        [*CUSTOMER_VALUES, "is_deleted"],
    )
    return log_df.select(
        "customer_id", "version", "column_name", "changed_at", "old_value", "new_value"
    )


def net_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the net customer inserts, updates and deletes between 1 March and 1 June 2025."""
    data = SalesData(spark, data_dir)
    start = datetime(2025, 3, 1)
    end = datetime(2025, 6, 1)
    changes_df = changes.get_net_changes(
        data.history("customers"), CUSTOMERS.keys, CUSTOMER_VALUES, start, end
    )
    return data.new_warehouse().publish("customer_net_changes", changes_df)


def multi_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first and last versions of each changed customer; a changed ``created_at`` marks a reused id."""
    timeline = SalesData(spark, data_dir).timeline("customers")
    tracked_columns = ["effective_from", "industry", "annual_revenue"]
    return changes.get_first_and_last_versions(
        timeline, tracked_columns, "created_at"
    ).selectExpr(
        "customer_id",
        "versions",
        "first.effective_from AS first_from",
        "last.effective_from AS last_from",
        "first.industry AS first_industry",
        "last.industry AS last_industry",
        "first.annual_revenue AS first_revenue",
        "last.annual_revenue AS last_revenue",
        "reused AS id_reused",
    )


def industry_value_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's industry history, merging consecutive versions with the same industry."""
    return changes.get_value_runs(
        SalesData(spark, data_dir).timeline("customers"), "industry"
    ).drop("next_value")


def soft_delete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer soft delete, with the last name before deletion and any later restore."""
    deletes_df = changes.find_soft_deletes(
        SalesData(spark, data_dir).timeline("customers"), "company_name"
    )
    return deletes_df.withColumnRenamed("last_live_label", "last_live_name")


def bulk_insert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps of customer bulk inserts, and confirm that each customer has its own version history."""
    history_df = SalesData(spark, data_dir).history("customers")
    return changes.find_bulk_inserts(
        history_df, CUSTOMERS.keys, _BULK_INSERT_CUSTOMERS
    ).withColumnRenamed("keys", "customers")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and wait times of each order status transition."""
    transitions_df = changes.summarize_transitions(
        SalesData(spark, data_dir).timeline("orders"), "order_status"
    )
    return transitions_df.withColumnsRenamed(
        {"from_value": "from_status", "to_value": "to_status", "keys": "orders"}
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stock inserts, updates and hard deletes by diffing the weekly full snapshots."""
    snapshots_df = SalesData(spark, data_dir).landing("stock")
    return changes.diff_snapshots(
        snapshots_df, STOCK.keys, ["on_hand", "reorder_level"]
    ).selectExpr(
        "ingested_at",
        *STOCK.keys,
        "operation",
        "old.on_hand AS old_on_hand",
        "new.on_hand AS new_on_hand",
        "old.reorder_level AS old_reorder_level",
        "new.reorder_level AS new_reorder_level",
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer ids that are transitively linked by any current or historical company name."""
    landing_df = SalesData(spark, data_dir).landing("customers")
    versions_df = deduplicate_rows(
        get_usable_rows(landing_df, CUSTOMERS), CUSTOMERS.keys, ["company_name"]
    )
    normalized_name = f"nullif(translate(trim(company_name), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS name"
    return find_linked_groups(
        versions_df.selectExpr("customer_id", normalized_name), "customer_id", "name"
    )


def customer_deletion_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 60-day deletion risk model on the 10 February 2025 customer snapshot and score the 15 April snapshot."""
    history_df = SalesData(spark, data_dir).history("customers")
    return predict_deletion_risk(
        history_df, datetime(2025, 2, 10), datetime(2025, 4, 15), timedelta(days=60)
    )
