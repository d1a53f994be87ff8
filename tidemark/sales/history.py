"""Jobs that build and refresh the sales schema's SCD2 history and current tables, and maintain its landing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tidemark.config import SCD2, ReplicationConfig, TableFilter
from tidemark.functions.times import instant
from tidemark.model import SCD2_COLUMNS, TableSpec
from tidemark.operators.changes import compare_current_versions
from tidemark.operators.enrich import enrich_customers, with_broken_rules
from tidemark.operators.history import build_history, squash_versions
from tidemark.operators.landing import (
    compact,
    find_hash_collisions,
    rejected_rows,
    rejects_with_lost_keys,
    count_cast_failures,
)
from tidemark.operators.schema import cast_columns
from tidemark.operators.skew import salted_join
from tidemark.plans.history_tables import (
    HistoryTables,
    discover_history_tables,
    refresh_all,
)
from tidemark.plans.recovery import tombstone_hard_deletes, roll_back_loads
from tidemark.plans.replicate import replicate
from tidemark.plans.validation import validate_schema
from tidemark.runtime import ensure_parallelism, run_in_parallel
from tidemark.sales.tables import (
    CUSTOMER_VALUES,
    CUSTOMERS,
    ORDERS,
    RUN_TIME,
    SCHEMA_NAME,
    SPECS,
    STOCK,
    SalesData,
    format_history_for_export,
    build_history_report,
    history_tables,
    key_as_row_key,
)
from tidemark.sinks.history_store import HistoryStore
from tidemark.sinks.warehouse import REJECTS

_FIRST_REFRESH = instant(datetime(2025, 6, 1))
_SECOND_REFRESH = instant(datetime(2025, 6, 10))
_FAULTY_LOADS = datetime(2025, 6, 5), datetime(2025, 6, 6)


def scd2_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer SCD2 history, handling duplicate and late-arriving rows, and route invalid rows to rejects."""
    data = SalesData(spark, data_dir)
    customer_tables = history_tables(data.new_warehouse(), "customers")
    landing_df = data.landing("customers")
    transforms = {
        customer_tables.history: build_history,
        customer_tables.rejects: rejected_rows,
    }
    run_in_parallel(
        spark,
        lambda table: table.replace(transforms[table](landing_df, CUSTOMERS)),
        transforms,
    )
    return build_history_report(customer_tables.history.read())


def scd2_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record for each customer, excluding soft-deleted customers."""
    data = SalesData(spark, data_dir)
    current_table = history_tables(data.new_warehouse(), "customers").current
    current_table.replace(data.current("customers"))
    return current_table.read()


def scd2_build_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history and current tables for every landing table, regardless of schema, and return their row counts."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse(*SPECS)
    schemas = {table: spec.columns for table, spec in SPECS.items()}
    tables = discover_history_tables(
        warehouse, ReplicationConfig(keys={"stock": STOCK.keys}), schemas
    )
    refresh_all(warehouse, tables, full=True).raise_on_failure()
    return data.per_table(
        lambda name: tables[name]
        .counts()
        .select(lit(tables[name].spec.time_column).alias("time_column"), "*"),
        tuple(tables),
    )


def scd2_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history as of the end of May, merge June's rows in two batches, and return the result."""
    data = SalesData(spark, data_dir)
    order_tables = history_tables(data.new_warehouse(), "orders")
    landing_df = data.landing("orders")
    order_tables.load(
        landing_df.where(f"ingested_at IS NULL OR ingested_at < {_FIRST_REFRESH}")
    )
    order_tables.load(
        landing_df.where(
            f"ingested_at >= {_FIRST_REFRESH} AND ingested_at < {_SECOND_REFRESH}"
        )
    )
    order_tables.load(landing_df.where(f"ingested_at >= {_SECOND_REFRESH}"))
    return build_history_report(order_tables.history.read().drop("is_deleted"))


def scd2_without_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock history per product and site. With no watermark column, each version starts when first ingested."""
    return build_history_report(
        SalesData(spark, data_dir).history("stock").drop("is_deleted")
    )


def scd2_keyless_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all customer versions in a single sequence, as is done for tables without a usable key."""
    landing_df = SalesData(spark, data_dir).landing("customers")
    history_df = format_history_for_export(
        build_history(landing_df, TableSpec.infer(CUSTOMERS.columns, keys=[]))
    )
    return history_df.select(
        "version",
        "customer_id",
        "row_hash",
        "effective_from",
        "effective_to",
        "is_current",
    )


def customer_history_squashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop customer versions in which only ``updated_at`` changed, producing a smaller dimension for joins."""
    squashed = squash_versions(
        SalesData(spark, data_dir).timeline("customers"),
        [*CUSTOMER_VALUES, "is_deleted"],
    )
    return format_history_for_export(squashed.rows).select(
        "customer_id", *CUSTOMER_VALUES, "is_deleted", *SCD2_COLUMNS
    )


def key_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer history, then look up the full history of the customer with the most versions."""
    data = SalesData(spark, data_dir)
    store = HistoryStore(
        history_tables(data.new_warehouse(), "customers").history, CUSTOMERS
    )
    store.rebuild(data.landing("customers"))
    most_versioned_key = (
        store.open_versions()
        .orderBy(desc("version"), "customer_id")
        .select("customer_id")
        .first()
    )
    versions_df = store.lookup(most_versioned_key or [None])
    return format_history_for_export(versions_df).select(
        "customer_id", *CUSTOMER_VALUES, "is_deleted", *SCD2_COLUMNS
    )


def hard_delete_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tombstones for customers hard-deleted from the source, which watermark-based loads cannot detect."""
    data = SalesData(spark, data_dir)
    customer_tables = history_tables(data.new_warehouse("customers"), "customers")
    customer_tables.refresh()
    before_df = customer_tables.history.read()
    tombstone_hard_deletes(
        customer_tables, data.source("customers"), SCHEMA_NAME, RUN_TIME
    )
    tombstones_df = compare_current_versions(
        before_df, customer_tables.history.read(), CUSTOMERS.keys
    ).where("version > earlier.version")
    return tombstones_df.selectExpr(
        "customer_id",
        "version",
        "effective_from",
        "earlier.effective_from AS previous_from",
        "company_name",
        "annual_revenue",
    )


def bad_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the 5 June customer loads in the landing, history and current tables; report each version's outcome."""
    customer_tables = history_tables(
        SalesData(spark, data_dir).new_warehouse("customers", with_state=True),
        "customers",
    )
    customer_tables.refresh()
    join_keys = ["customer_id", "row_hash"]
    before_df = customer_tables.history.read().selectExpr(
        *join_keys, "version AS old_version", "effective_from"
    )
    roll_back_loads(customer_tables, *_FAULTY_LOADS)
    after_df = format_history_for_export(customer_tables.history.read()).select(
        *join_keys, "version", "effective_to", "is_current"
    )
    current_df = customer_tables.current.read().selectExpr(
        "customer_id", "true AS live"
    )
    comparison_df = salted_join(before_df, current_df, ["customer_id"], "left").join(
        after_df, join_keys, "left"
    )
    return comparison_df.selectExpr(
        "customer_id",
        "old_version",
        "effective_from",
        "version IS NULL AS withdrawn",
        "version",
        "effective_to",
        "is_current",
        "live IS NOT NULL AS live_after",
    )


def customers_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every landed customer row with its upper-case name, region code, revenue tier and revenue per employee."""
    data = SalesData(spark, data_dir)
    typed_df = cast_columns(
        ensure_parallelism(data.landing("customers")), CUSTOMERS.columns
    )
    return data.new_warehouse().publish(
        "customers_enriched", enrich_customers(typed_df)
    )


def replica_enrichment_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync enriched customers over two replication cycles, validate, and return each row with its rule violations.

    All check results, including the six enrichment rules, are written to the ``validation`` output table.
    """
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse("customers", with_state=True)
    source = data.as_source()
    config = ReplicationConfig(
        SCD2, tables=TableFilter(include="customers"), enrich="customers"
    )
    customer_tables = HistoryTables.configured(
        warehouse, "customers", config, CUSTOMERS.columns
    )
    customer_tables.refresh()
    for run_time in (RUN_TIME, RUN_TIME + config.target_lag):
        replicate(source, warehouse, config, run_time).raise_on_failure()
    warehouse.publish(
        "validation", validate_schema(source, warehouse, config).to_frame()
    )
    return with_broken_rules(customer_tables.enriched.read())


def landing_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landed orders deduplicated by row hash, which yields the same history, and report each row's copy count."""
    data = SalesData(spark, data_dir)
    compacted_df = data.new_warehouse().publish(
        "orders_compacted", compact(data.landing("orders"), ORDERS)
    )
    return compacted_df.selectExpr(
        "order_id",
        "row_hash",
        "order_status",
        "_merged.copies",
        "ingested_at AS first_ingested_at",
        "_merged.last_ingested_at",
    )


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landing rows with an invalid watermark or delete flag to rejects, flagging keys left without history."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse()

    def write_rejects(table: str) -> DataFrame:
        rejects_table = warehouse.table(REJECTS, table)
        rejects_table.replace(rejects_with_lost_keys(data.landing(table), SPECS[table]))
        return rejects_table.read().selectExpr(
            key_as_row_key(table),
            "reject_reason AS reason",
            "reject_text AS bad_text",
            "ingested_at",
            "key_lost",
        )

    return data.per_table(write_rejects)


def landing_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed strings that fail to cast to decimal, timestamp or boolean and so become null in history."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: count_cast_failures(data.landing(table), SPECS[table])
    )


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct landing rows that share a row hash and are therefore treated as one version."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: find_hash_collisions(
            data.landing(table), SPECS[table]
        ).selectExpr(key_as_row_key(table), "row_hash", "variants", "landing_rows")
    )
