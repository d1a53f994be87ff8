"""Publish the sales replica so other sessions can query its tables by name in SQL."""

from __future__ import annotations

from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.names import quote_identifier
from tidemark.functions.times import instant
from tidemark.runtime import run_in_parallel
from tidemark.sales.tables import SPECS, SalesData, history_tables
from tidemark.sinks.publication import Publication

# Session config keys that override the default schema names, ``raw`` and ``dim``.
LANDING_SCHEMA = "spark.tidemark.sales.landingSchema"
HISTORY_SCHEMA = "spark.tidemark.sales.historySchema"

_LANDED_IN_JUNE = f"ingested_at >= {instant(datetime(2025, 6, 1))}"
_CUSTOMER_OVERVIEW = """
SELECT {stage} AS stage, customer_id, versions, landing_rows, live.customer_id IS NOT NULL AS is_live, company_name,
       annual_revenue, coalesce(orders, 0) AS orders, CAST(coalesce(amount, 0) AS DECIMAL(38, 2)) AS amount
FROM (SELECT customer_id, count(*) AS versions FROM {dim}.customers_scd2 GROUP BY customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS landing_rows FROM {raw}.customers GROUP BY customer_id) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS orders, sum(total_amount) AS amount
           FROM {dim}.orders_current GROUP BY customer_id) USING (customer_id)
LEFT JOIN {dim}.customers_current AS live USING (customer_id)
"""
# View names are shared across sessions, so serialize concurrent runs within a process.
_view_names_lock = Lock()


def publish_replica_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all landing, history and current tables; query them from another session before and after June's load."""
    data = SalesData(spark, data_dir)
    defaults = Publication()
    landing_schema = spark.conf.get(LANDING_SCHEMA, defaults.landing_schema)
    history_schema = spark.conf.get(HISTORY_SCHEMA, defaults.history_schema)
    warehouse = data.new_warehouse(
        publication=Publication(landing_schema, history_schema)
    )
    reader_session = spark.newSession()
    overview_table = warehouse.output("customer_overview")

    def run_stage(stage: int, ingestion_filter: str) -> None:
        batches = {
            table: data.landing(table).where(ingestion_filter) for table in SPECS
        }
        run_in_parallel(
            spark,
            lambda table: history_tables(warehouse, table).load(batches[table]),
            batches,
        )
        overview_table.append(
            reader_session.sql(
                _CUSTOMER_OVERVIEW.format(
                    stage=stage,
                    raw=quote_identifier(landing_schema),
                    dim=quote_identifier(history_schema),
                )
            )
        )

    with _view_names_lock:
        run_stage(1, f"({_LANDED_IN_JUNE}) IS NOT TRUE")
        run_stage(2, _LANDED_IN_JUNE)
    return overview_table.read()
