"""Jobs that ingest the sales source tables into landing: mirrors, incremental loads, backfills and watermark state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tidemark.config import (
    CDC,
    DEFAULT_SOURCE_SYSTEM,
    GOLD_MIRROR,
    SCD2,
    ReplicationConfig,
    TableFilter,
)
from tidemark.functions.times import instant
from tidemark.operators.changes import compare_current_versions
from tidemark.operators.history import find_versions_missing_from_landing
from tidemark.operators.profile import find_duplicate_keys
from tidemark.operators.schema import add_load_columns
from tidemark.plans.first_load import backfill, write_pages
from tidemark.plans.inventory import inventory
from tidemark.plans.landing_tables import create_landing_tables
from tidemark.plans.range_extract import PagedCopy
from tidemark.plans.recovery import recover_watermarks
from tidemark.plans.replicate import LOADED, TableLoad, replicate, discover_table_loads
from tidemark.runtime import create_local_df, union_all
from tidemark.sales.tables import (
    CUSTOMERS,
    REPLICATED_TABLE_FILTER,
    ORDERS,
    REPLICATED_TABLES,
    RUN_TIME,
    SCHEMA_NAME,
    SPECS,
    SalesData,
    history_tables,
    key_as_row_key,
)
from tidemark.scratch import new_scratch_path
from tidemark.sinks.warehouse import LANDING, Warehouse
from tidemark.sources.catalog import landing_columns
from tidemark.sources.jdbc import JdbcSource
from tidemark.sources.json_records import read_records, write_records

# Spark config key for the JDBC URL of the live sales database.
DATABASE_URL = "spark.tidemark.sales.url"

_MIRROR_RUN_TIMES = (
    RUN_TIME + timedelta(milliseconds=750),
    RUN_TIME + timedelta(minutes=15, milliseconds=750),
)
_POLL_TIMES = (RUN_TIME, RUN_TIME + timedelta(minutes=5))
_SCHEMA_RUN_TABLES = TableFilter(
    include="Customers, ORDERS ,products,sealed_bids,unit_codes,open_orders",
    exclude="orders",
)
_BACKFILL_STEPS = 20


def _load(
    data: SalesData, table: str, warehouse: Warehouse, config: ReplicationConfig
) -> TableLoad:
    return discover_table_loads(data.as_source(), warehouse, config, RUN_TIME)[table]


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source before replication: declared column types, null counts, row counts and max watermarks."""
    data = SalesData(spark, data_dir)
    profile_df = inventory(
        spark,
        data.as_source(),
        REPLICATED_TABLE_FILTER,
        declared=data.catalog(with_views=True),
    )
    return profile_df.select(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "row_count",
        "null_count",
        "max_watermark",
    )


def source_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the source before they produce tied or spurious SCD2 versions."""
    data = SalesData(spark, data_dir)
    return data.per_table(
        lambda table: find_duplicate_keys(
            data.source(table), SPECS[table].keys
        ).selectExpr(
            key_as_row_key(table),
            "row_count",
            "distinct_rows",
            "latest_change AS latest_updated_at",
            "ambiguous",
        )
    )


def landing_tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty landing table for every base table in the catalog, and list the created tables' columns."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse()
    create_landing_tables(warehouse, data.catalog())
    return landing_columns(data.listing(), SCHEMA_NAME).where(
        col("landing_table").isin(warehouse.names(LANDING))
    )


def gold_mirror_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source with two full reloads 15 minutes apart, and return the mirrored orders."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse()
    config = ReplicationConfig(GOLD_MIRROR, None, REPLICATED_TABLE_FILTER)
    for run_time in _MIRROR_RUN_TIMES:
        replicate(data.as_source(), warehouse, config, run_time).raise_on_failure()
    return warehouse.landing("orders").read()


def gold_mirror_change_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and report two mirror cycles, reloading only tables whose source watermark exceeds the stored one."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse(with_state=True)
    config = ReplicationConfig(GOLD_MIRROR, tables=REPLICATED_TABLE_FILTER)
    reports = [
        replicate(data.as_source(), warehouse, config, run_time).raise_on_failure()
        for run_time in _MIRROR_RUN_TIMES
    ]
    return union_all(
        report.to_frame().selectExpr(
            f"{cycle_no} AS cycle_no",
            "table_name",
            "previous_watermark AS stored_max",
            "source_max",
            f"status = '{LOADED}' AS reloaded",
            "rows_loaded",
        )
        for cycle_no, report in enumerate(reports, start=1)
    )


def cdc_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll twice for rows after the stored watermarks, and return the loaded rows with each table's new watermark."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse(with_state=True)
    config = ReplicationConfig(CDC, tables=REPLICATED_TABLE_FILTER)
    for run_time in _POLL_TIMES:
        replicate(data.as_source(), warehouse, config, run_time).raise_on_failure()

    def read_landing(table: str) -> DataFrame:
        load_columns = (
            "source_system",
            "source_table",
            "source_schema",
            "replication_mode",
            "ingested_at",
        )
        watermark_expr = f"{instant(warehouse.watermarks.get(table))} AS watermark"
        return (
            warehouse.landing(table)
            .read()
            .selectExpr(
                key_as_row_key(table), "updated_at", *load_columns, watermark_expr
            )
        )

    return union_all(map(read_landing, REPLICATED_TABLES))


def replicate_schema_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the selected catalog tables, and report each table's status, including failures."""
    data = SalesData(spark, data_dir)
    config = ReplicationConfig(CDC, tables=_SCHEMA_RUN_TABLES)
    report = replicate(
        data.as_source(from_catalog=True), data.new_warehouse(), config, RUN_TIME
    )
    return report.to_frame().select(
        "table_name", "status", "rows_loaded", "watermark", "message"
    )


def live_database_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the live database's tables, and extract rows after each stored watermark using parallel paged reads.

    ``spark.tidemark.sales.url`` specifies the database, which may receive concurrent writes. If it is unset, the job
    reads the table exports in ``data_dir`` instead, and catalog tables without an export fail. The ``source`` column
    indicates which source was used.
    """
    data = SalesData(spark, data_dir)
    url = spark.conf.get(DATABASE_URL, None)
    source = (
        JdbcSource(spark, url, SCHEMA_NAME)
        if url
        else data.as_source(from_catalog=True)
    )
    report_df = replicate(
        source, data.new_warehouse(with_state=True), ReplicationConfig(CDC)
    ).to_frame()
    source_type = lit("database" if url else "unloaded files").alias("source")
    return report_df.select(
        "table_name",
        source_type,
        "status",
        "rows_loaded",
        "previous_watermark",
        "watermark",
        "message",
    )


def scd2_replication_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one SCD2 replication cycle, and return each customer's latest version and the number of versions added."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse("customers", with_state=True)
    customer_tables = history_tables(warehouse, "customers")
    customer_tables.refresh()
    before_df = customer_tables.history.read()
    _load(data, "customers", warehouse, ReplicationConfig(SCD2)).run()
    return compare_current_versions(
        before_df, customer_tables.history.read(), CUSTOMERS.keys
    ).selectExpr(
        *CUSTOMERS.columns.names,
        "version",
        "version - coalesce(earlier.version, 0) AS versions_added",
    )


def cdc_state_reset_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the orders watermark, run a full resync, and return the versions previously missing from history."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse("orders", with_state=True)
    _load(data, "orders", warehouse, ReplicationConfig(SCD2)).resync()
    new_versions_df = find_versions_missing_from_landing(
        history_tables(warehouse, "orders").history.read(),
        data.landing("orders"),
        ORDERS,
    )
    return new_versions_df.select(
        "order_id",
        "version",
        "row_hash",
        "order_status",
        "total_amount",
        "effective_from",
        "is_current",
    )


def extract_overlap_reread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with a 24-hour lookback from the watermark, and classify each change as known, recovered or new."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse("orders", with_state=True)
    config = ReplicationConfig(CDC, overlap=timedelta(hours=24))
    _, reread_df = _load(data, "orders", warehouse, config).reread()
    return reread_df.groupBy("order_id", "updated_at", expr("_kind AS kind")).agg(
        expr("count(*) AS source_rows")
    )


def watermark_state_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the watermarks from the landing tables, and report whether the stored values were behind or ahead."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse(with_state=True)
    comparison_df = recover_watermarks(
        warehouse.watermarks,
        {t: (data.landing(t), SPECS[t]) for t in REPLICATED_TABLES},
    )
    warehouse.publish("sync_state", warehouse.watermarks.read())
    return comparison_df


def extract_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial orders extract as 10,000-row pages in watermark order, and return the row and page numbers."""
    orders_df = (
        SalesData(spark, data_dir)
        .as_source()
        .read_changed("orders", "updated_at", None)
    )
    paged_df = write_pages(
        orders_df, ["updated_at", "order_id"], new_scratch_path(spark, "pages")
    )
    return paged_df.select("row_no", "page_no", "order_id", "updated_at")


def key_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy tables with numeric, string and composite keys in balanced pages, and count the copied rows per key."""
    data = SalesData(spark, data_dir)
    warehouse = data.new_warehouse()
    sources = {
        "src_orders": (data.source("orders"), None, "order_id"),
        "raw_orders": (data.landing("orders"), "product_name", None),
        "raw_stock": (data.landing("stock"), "site_code", "product_id"),
    }

    def copy_and_count_by_key(name: str) -> DataFrame:
        df, string_key, numeric_key = sources[name]
        paged_copy = PagedCopy(
            warehouse.output(name),
            warehouse.output(f"{name}_pages"),
            [*filter(None, (string_key, numeric_key))],
        )
        paged_copy.extract(df)
        key_exprs = (
            f"CAST({string_key or 'NULL'} AS STRING) AS key_text",
            f"CAST({numeric_key or 'NULL'} AS BIGINT) AS key_number",
        )
        counts_df = (
            paged_copy.rows.read().groupBy(*map(expr, key_exprs), "page_no").count()
        )
        return counts_df.selectExpr(
            "key_text", "key_number", "count AS row_count", "page_no"
        )

    return data.per_table(copy_and_count_by_key, tuple(sources))


def backfill_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill customers in batches of 5% of the table, and return each batch's watermark range and row count."""
    data = SalesData(spark, data_dir)
    table_load = _load(data, "customers", data.new_warehouse(), ReplicationConfig(CDC))
    batches = [
        (batch_no, *batch)
        for batch_no, batch in enumerate(backfill(table_load, _BACKFILL_STEPS), start=1)
    ]
    schema = "round_no INT, from_watermark TIMESTAMP_NTZ, to_watermark TIMESTAMP_NTZ, rows_loaded BIGINT"
    return create_local_df(spark, batches, schema)


def extract_to_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers as JSON records with load metadata columns, then read them back."""
    customers_df = SalesData(spark, data_dir).source("customers")
    with_metadata_df = add_load_columns(
        customers_df,
        DEFAULT_SOURCE_SYSTEM,
        SCHEMA_NAME,
        "customers",
        GOLD_MIRROR,
        RUN_TIME,
    )
    output_dir = new_scratch_path(spark, "records")
    write_records(with_metadata_df, output_dir)
    return read_records(spark, output_dir, with_metadata_df.schema)
