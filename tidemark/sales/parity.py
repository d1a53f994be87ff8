"""Source-to-replica reconciliation, table audits and repair jobs for the sales schema."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import SCD2, ReplicationConfig
from tidemark.functions.times import instant
from tidemark.operators import reconcile
from tidemark.operators.audit import find_broken_chains, find_chain_gaps
from tidemark.operators.enrich import find_enrichment_violations
from tidemark.operators.history import get_latest_numbered_versions, get_latest_versions
from tidemark.plans import validation
from tidemark.plans.recovery import repair_history, repair_replica
from tidemark.replica import Replica
from tidemark.sales.tables import (
    CUSTOMER_VALUES,
    CUSTOMERS,
    REPLICATED_TABLE_FILTER,
    ORDERS,
    REPLICATED_TABLES,
    SPECS,
    SalesData,
    format_history_for_export,
    history_tables,
)

# Customer IDs allowed to exist in the replica but not in the source.
ALLOWED_EXTRA_CUSTOMERS = (9,)
_BATCH_START = instant(datetime(2025, 6, 1))
_RANGE_WIDTHS = (2**32, 2**24, 2**16, 2**8, 2**4, 1)
_DIGEST_WIDTH = 2**8


def _active_customers(data: SalesData) -> DataFrame:
    return reconcile.filter_active_rows(data.source("customers"), CUSTOMERS)


def parity_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all sixteen checks in one job: row counts, customer parity, SCD2 chain integrity and enrichment rules."""
    data = SalesData(spark, data_dir)
    read_source = partial(data.source, "customers")
    read_current = validation.memoize_table(partial(data.current, "customers"))
    suite = [
        *[
            validation.row_count_check(
                t, partial(data.source, t), partial(data.landing, t)
            )
            for t in REPLICATED_TABLES
        ],
        validation.key_checks(
            read_source, read_current, allowed=ALLOWED_EXTRA_CUSTOMERS
        ),
        validation.value_check(read_source, read_current, columns=CUSTOMER_VALUES),
        validation.chain_checks(data.legacy_history),
        validation.enrichment_checks(data.legacy_enriched),
    ]
    return validation.run_checks(spark, suite).to_frame()


def replica_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate in SCD2 mode, then validate the row counts, keys, values and version chains of every stored table.

    No changes are pending after the run, so further polling will not fix any reported violation.
    """
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse(*REPLICATED_TABLES, with_state=True)
    replica = Replica(
        data.as_source(),
        warehouse,
        ReplicationConfig(SCD2, tables=REPLICATED_TABLE_FILTER),
    )
    replica.replicate().raise_on_failure()
    return replica.validate().to_frame().drop("detail")


def row_count_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's total and distinct row counts in source and landing under the mirror and append rules."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: reconcile.row_count_parity(
            data.source(table), data.landing(table)
        )
    )


def key_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and extra keys in the current customer table relative to the active source customers."""
    data = SalesData(spark, data_dir)
    current_df = data.current("customers")
    return reconcile.find_key_differences(
        _active_customers(data), current_df, CUSTOMERS.keys, ALLOWED_EXTRA_CUSTOMERS
    )


def column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column-level mismatches between active source customers and their current replica rows."""
    data = SalesData(spark, data_dir)
    current_df = data.current("customers")
    return reconcile.find_column_mismatches(
        _active_customers(data), current_df, CUSTOMERS.keys, CUSTOMER_VALUES
    )


def orders_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare status and amount for orders in both source and replica, marking each value OK or MISMATCH."""
    data = SalesData(spark, data_dir)
    compare_columns = ["order_status", "total_amount"]
    return reconcile.pair_source_and_target(
        data.source("orders"), data.current("orders"), ORDERS.keys, compare_columns
    ).selectExpr(
        "order_id",
        "source.order_status AS source_status",
        "source.total_amount AS source_amount",
        "target.order_status AS target_status",
        "target.total_amount AS target_amount",
        "IF(source.order_status <=> target.order_status, 'OK', 'MISMATCH') AS status_verdict",
        "IF(source.total_amount <=> target.total_amount, 'OK', 'MISMATCH') AS amount_verdict",
    )


def reconcile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass/fail per replicated table, with counts of missing, extra and mismatched keys and past versions."""
    data = SalesData(spark, data_dir)

    def reconcile_table(table: str) -> DataFrame:
        return reconcile.reconcile_table(
            data.source(table),
            get_latest_numbered_versions(data.landing(table), SPECS[table]),
            SPECS[table],
        )

    return data.per_table(reconcile_table)


def order_drift_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify out-of-sync orders by cause, separating those the next load will fix from those needing a resync."""
    data = SalesData(spark, data_dir)
    return reconcile.diagnose_drift(
        data.source("orders"),
        get_latest_versions(data.landing("orders"), ORDERS),
        ORDERS,
        ["order_status", "quantity", "total_amount"],
        data.stored_watermark("orders"),
    )


def range_parity_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down into mismatches between source and replica, from wide order ID ranges to individual orders."""
    data = SalesData(spark, data_dir)
    source_and_target = (data.source("orders"), data.current("orders"))
    compare_columns = ["order_status", "total_amount"]
    return reconcile.find_mismatched_ranges(
        *source_and_target, "order_id", compare_columns, _RANGE_WIDTHS, _DIGEST_WIDTH
    )


def replica_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source into a drifted current customer table; return each customer's action and resulting values."""
    data = SalesData(spark, data_dir)
    replica_table = history_tables(data.new_warehouse(), "customers").current
    replica_table.replace(data.current("customers"))
    actions_df = repair_replica(
        replica_table, data.source("customers"), CUSTOMERS, CUSTOMER_VALUES
    )
    return actions_df.join(replica_table.read(), "customer_id", "left").select(
        "customer_id", "action", *CUSTOMER_VALUES
    )


def mutation_batch_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the June customer batch to the pre-June history, verify the result and return each customer's outcome."""
    data = SalesData(spark, data_dir)
    customer_tables = history_tables(data.new_warehouse(), "customers")
    landing_df = data.landing("customers")
    customer_tables.load(
        landing_df.where(f"ingested_at IS NULL OR ingested_at < {_BATCH_START}")
    )
    return validation.apply_and_verify(
        customer_tables, landing_df.where(f"ingested_at >= {_BATCH_START}")
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with an invalid version chain in the legacy history, with the result of each integrity rule."""
    return find_broken_chains(
        SalesData(spark, data_dir).legacy_history(), CUSTOMERS.keys
    )


def history_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and measure every gap and overlap between consecutive versions in the legacy history."""
    return find_chain_gaps(SalesData(spark, data_dir).legacy_history(), CUSTOMERS.keys)


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and store the legacy history; return the rebuilt chains with their old and new version numbers."""
    data = SalesData(spark, data_dir)
    legacy_tables = history_tables(data.new_warehouse(), "customers")
    rebuilt_df = format_history_for_export(
        repair_history(
            data.legacy_history(),
            CUSTOMERS.keys,
            legacy_tables.history,
            legacy_tables.rejects,
        )
    )
    return rebuilt_df.select(
        "customer_id",
        "old_version",
        "effective_from",
        "effective_to",
        "is_current",
        "version",
    )


def enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every violation of the six enrichment rules in the legacy enriched table."""
    return find_enrichment_violations(SalesData(spark, data_dir).legacy_enriched())
