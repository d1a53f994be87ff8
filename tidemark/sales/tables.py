"""Table definitions for the sales schema: columns, keys and paths within a data directory."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tidemark.config import TableFilter
from tidemark.functions.times import format_timestamp
from tidemark.model import IDENTITY_COLUMNS, TableSpec, landing_schema, build_schema
from tidemark.operators.history import (
    build_history,
    current_state,
    build_version_timeline,
)
from tidemark.operators.schema import with_derived_columns
from tidemark.operators.timeline import Timeline
from tidemark.plans.history_tables import HistoryTables
from tidemark.runtime import union_by_table
from tidemark.scratch import new_scratch_path
from tidemark.sinks.publication import Publication
from tidemark.sinks.warehouse import Warehouse
from tidemark.sinks.watermarks import STATE_SCHEMA
from tidemark.sources.catalog import LISTING_SCHEMA, Catalog
from tidemark.sources.folder import FolderSource
from tidemark.sources.json_records import FEED_SCHEMA, record_schema

logger = logging.getLogger(__name__)

SCHEMA_NAME = "sales"
# Snapshot time of the source tables.
RUN_TIME = datetime(2025, 7, 1)

_ID = LongType()
_COUNT = IntegerType()
_TEXT = StringType()
_FLAG = BooleanType()
_MONEY = DecimalType(15, 2)
_TIME = TimestampNTZType()

_CUSTOMER_VALUES = dict(
    company_name=_TEXT,
    industry=_TEXT,
    annual_revenue=_MONEY,
    employee_count=_COUNT,
    region=_TEXT,
)
# Customer attribute columns, excluding the key, timestamps and delete flag.
CUSTOMER_VALUES = list(_CUSTOMER_VALUES)

CUSTOMERS = TableSpec.infer(
    build_schema(
        customer_id=_ID,
        **_CUSTOMER_VALUES,
        created_at=_TIME,
        updated_at=_TIME,
        is_deleted=_FLAG,
    )
)
ORDERS = TableSpec.infer(
    build_schema(
        order_id=_ID,
        customer_id=_ID,
        product_name=_TEXT,
        quantity=_COUNT,
        unit_price=_MONEY,
        total_amount=_MONEY,
        order_status=_TEXT,
        order_date=_TIME,
        updated_at=_TIME,
    )
)
PRODUCTS = TableSpec.infer(
    build_schema(
        product_id=_ID,
        product_name=_TEXT,
        category=_TEXT,
        list_price=_MONEY,
        cost_price=_MONEY,
        supplier=_TEXT,
        in_stock=_FLAG,
        updated_at=_TIME,
    )
)
STOCK = TableSpec.infer(
    build_schema(product_id=_ID, site_code=_TEXT, on_hand=_COUNT, reorder_level=_COUNT),
    keys=["product_id", "site_code"],
)

SPECS = {"customers": CUSTOMERS, "orders": ORDERS, "products": PRODUCTS, "stock": STOCK}
LANDING_SCHEMAS = {
    table: landing_schema(record_schema(spec.columns)) for table, spec in SPECS.items()
}
# Tables that have a watermark and an available source table.
REPLICATED_TABLES = ("customers", "orders", "products")
REPLICATED_TABLE_FILTER = TableFilter(include=",".join(REPLICATED_TABLES))

LEGACY_HISTORY_SCHEMA = build_schema(
    customer_id=_ID,
    **_CUSTOMER_VALUES,
    is_deleted=_FLAG,
    effective_from=_TIME,
    effective_to=_TIME,
    is_current=_FLAG,
    version=_ID,
)
LEGACY_ENRICHED_SCHEMA = build_schema(
    customer_id=_ID,
    **_CUSTOMER_VALUES,
    company_name_upper=_TEXT,
    region_code=_TEXT,
    revenue_tier=_TEXT,
    revenue_per_employee=_MONEY,
    source_system=_TEXT,
    ingested_at=_TIME,
)


@dataclass(frozen=True)
class SalesData:
    """Reader for a directory of sales source (``src_*``), landing (``raw_*``), feed and control tables."""

    spark: SparkSession
    folder: str

    def source(self, table: str) -> DataFrame:
        """Read a source table with its typed schema."""
        return self._read(f"src_{table}", SPECS[table].columns)

    def landing(self, table: str) -> DataFrame:
        """Read a landing table, which stores monetary amounts, timestamps and booleans as strings."""
        return self._read(f"raw_{table}", LANDING_SCHEMAS[table])

    def timeline(self, table: str) -> Timeline:
        """Build a landing table's ordered version timeline, for computing metrics over each key's versions."""
        return build_version_timeline(self.landing(table), SPECS[table])

    def history(self, table: str) -> DataFrame:
        """Build the SCD2 history of a landing table."""
        return build_history(self.landing(table), SPECS[table])

    def current(self, table: str) -> DataFrame:
        """Compute the current state of a landing table."""
        return current_state(self.landing(table), SPECS[table])

    def feed(self) -> DataFrame:
        """Read the JSON records awaiting ingestion into the landing tables."""
        return self._read("extract_feed", FEED_SCHEMA)

    def listing(self) -> DataFrame:
        """Read the source's table and column metadata."""
        return self._read("source_catalog", LISTING_SCHEMA)

    def catalog(self, with_views: bool = False) -> Catalog:
        """Return the source's catalog of base tables in the sales schema, optionally including views."""
        return Catalog.from_listing(self.listing(), SCHEMA_NAME, with_views)

    def revised_catalog(self) -> Catalog:
        """Return the catalog of base tables built from the corrected source metadata."""
        return Catalog.from_listing(
            self._read("revised_catalog", LISTING_SCHEMA), SCHEMA_NAME
        )

    def sync_state(self) -> DataFrame:
        """Read the loader's stored watermarks."""
        return self._read("sync_state", STATE_SCHEMA)

    def stored_watermark(self, table: str) -> datetime | None:
        """Return the loader's stored watermark for a table, or ``None`` if there is none."""
        state_row = self.sync_state().where(col("table_name") == table).first()
        return state_row.max_value if state_row else None

    def legacy_history(self) -> DataFrame:
        """Read the customer history written by a legacy installation."""
        return self._read("legacy_history", LEGACY_HISTORY_SCHEMA)

    def legacy_enriched(self) -> DataFrame:
        """Read the enriched customer table written by a legacy installation."""
        return self._read("legacy_enriched", LEGACY_ENRICHED_SCHEMA)

    def as_source(self, from_catalog: bool = False) -> FolderSource:
        """Return a replication source that discovers tables in the directory, or in the catalog if ``from_catalog``."""
        catalog_path = self._path("source_catalog") if from_catalog else None
        schemas = {table: SPECS[table].columns for table in REPLICATED_TABLES}
        return FolderSource(
            self.spark, self.folder, SCHEMA_NAME, "src_", catalog_path, schemas
        )

    def new_warehouse(
        self,
        *landing_tables: str,
        with_state: bool = False,
        publication: Publication | None = None,
    ) -> Warehouse:
        """Create a warehouse in the shared checkpoint directory.

        The ``landing_tables`` are seeded with their existing landing rows, and ``with_state`` imports the loader's
        watermarks. Subsequent writes go to the warehouse, not to the data directory.
        """
        warehouse = Warehouse(
            self.spark, new_scratch_path(self.spark, "warehouse"), publication
        )
        logger.info("storing tables under %s", warehouse.root)
        for table in landing_tables:
            warehouse.landing(table).adopt(
                self._path(f"raw_{table}"), LANDING_SCHEMAS[table]
            )
        if with_state:
            warehouse.watermarks.adopt(self.sync_state())
        return warehouse

    def per_table(
        self,
        build_df: Callable[[str], DataFrame],
        tables: tuple[str, ...] = REPLICATED_TABLES,
    ) -> DataFrame:
        """Union the results of ``build_df`` for each table, adding ``table_name`` as the first column."""
        return union_by_table(self.spark, tables, build_df)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))


def history_tables(warehouse: Warehouse, table: str) -> HistoryTables:
    """Return the warehouse's landing, history, current and reject tables for a sales table."""
    return HistoryTables(
        warehouse, table, SPECS[table].keys, types=SPECS[table].columns
    )


def key_as_row_key(table: str) -> str:
    """Return a select expression that aliases a table's key as ``row_key``, the name used in multi-table results."""
    return f"{SPECS[table].keys[0]} AS row_key"


def format_history_for_export(history: DataFrame) -> DataFrame:
    """Format ``effective_to`` as a string, since many downstream tools cannot represent timestamps in the year 9999."""
    return with_derived_columns(history, effective_to=format_timestamp("effective_to"))


def build_history_report(history: DataFrame) -> DataFrame:
    """Drop the columns needed only for refreshes, then apply ``format_history_for_export``."""
    return format_history_for_export(history.drop(*IDENTITY_COLUMNS))
