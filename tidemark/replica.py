"""The ``Replica`` facade: a source, a warehouse, their replication config and the jobs that run on them."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.config import SCD2, ReplicationConfig, TableFilter
from tidemark.functions.names import quote_identifier
from tidemark.plans.first_load import backfill
from tidemark.plans.history_tables import discover_history_tables, refresh_all
from tidemark.plans.inventory import inventory
from tidemark.plans.landing_tables import (
    compact_landing,
    create_landing_tables,
    migrate_landing_tables,
)
from tidemark.plans.recovery import (
    tombstone_hard_deletes,
    recover_watermarks,
    roll_back_loads,
)
from tidemark.plans.replicate import LOADED, TableLoad, replicate, discover_table_loads
from tidemark.plans.report import SKIPPED, RunReport, TableStatus, for_each_table
from tidemark.plans.routing import FeedRouter
from tidemark.plans.validation import SuiteReport, validate_schema
from tidemark.scratch import find_stale_scratch_tables
from tidemark.sinks.publication import Publication
from tidemark.sinks.table import StoredTable
from tidemark.sinks.warehouse import UNREADABLE, Warehouse
from tidemark.sources.base import Source
from tidemark.sources.folder import FolderSource
from tidemark.sources.jdbc import JdbcSource
from tidemark.sources.json_records import FEED_SCHEMA
from tidemark.sources.metastore import MetastoreSource
from tidemark.sources.schemas import MultiSchemaSource
from tidemark.streaming.ingest import ingest_feed
from tidemark.streaming.polling import start_continuous_replication
from tidemark.streaming.runner import read_file_stream

_SOURCE_CLASSES = {
    "folder": FolderSource,
    "jdbc": JdbcSource,
    "metastore": MetastoreSource,
}


def _build_source(
    spark: SparkSession,
    kind: str = "",
    options_from_env: dict | None = None,
    **settings,
) -> Source:
    if kind not in _SOURCE_CLASSES:
        raise ValueError(
            f"source kind must be one of {', '.join(_SOURCE_CLASSES)}, not {kind!r}"
        )
    if options_from_env:
        secrets = {
            option: os.environ[env_var] for option, env_var in options_from_env.items()
        }
        settings["options"] = settings.get("options", {}) | secrets
    return _SOURCE_CLASSES[kind](spark, **settings)


def _build_config(tables: dict | None = None, **settings) -> ReplicationConfig:
    for name in ("overlap", "target_lag"):
        if f"{name}_minutes" in settings:
            settings[name] = timedelta(minutes=settings.pop(f"{name}_minutes"))
    return ReplicationConfig(tables=TableFilter(**tables or {}), **settings)


@dataclass(frozen=True)
class Replica:
    """Runs jobs on the tables selected by ``config``. Jobs that report per-table status isolate failures by table."""

    source: Source
    warehouse: Warehouse
    config: ReplicationConfig = ReplicationConfig()

    def __post_init__(self) -> None:
        if self.config.tables.schemas and not isinstance(
            self.source, MultiSchemaSource
        ):
            object.__setattr__(
                self,
                "source",
                MultiSchemaSource(self.source, self.config.tables.schemas),
            )

    @classmethod
    def from_toml(cls, spark: SparkSession, text: str) -> Replica:
        """Parse ``warehouse``, ``[source]``, ``[replication]`` and ``[publish]``. Unknown keys raise an error."""

        def build(
            warehouse: str,
            source: dict,
            replication: dict | None = None,
            publish: dict | None = None,
        ) -> Replica:
            target = Warehouse(
                spark, warehouse, None if publish is None else Publication(**publish)
            )
            return cls(
                _build_source(spark, **source),
                target,
                _build_config(**replication or {}),
            )

        return build(**tomllib.loads(text))

    def only(self, tables: str) -> Replica:
        """Return a copy of this replica restricted to a comma-separated list of tables."""
        table_filter = TableFilter(include=tables, schemas=self.config.tables.schemas)
        return replace(self, config=replace(self.config, tables=table_filter))

    def inventory(self) -> DataFrame:
        """Profile the columns, row counts, nulls and latest change of the source tables."""
        return inventory(
            self.warehouse.spark,
            self.source,
            self.config.tables,
            self.config.watermark_column,
        )

    def create_tables(self) -> RunReport:
        """Create missing landing tables from the source catalog."""
        return create_landing_tables(
            self.warehouse, self.source.discover(), self.config.tables
        )

    def migrate(self) -> RunReport:
        """Add landing tables and columns and widen types to match the source catalog. Reject incompatible tables."""
        return migrate_landing_tables(
            self.warehouse, self.source.discover(), self.config.tables
        )

    def replicate(self) -> RunReport:
        """Run one replication cycle in the configured mode."""
        return replicate(self.source, self.warehouse, self.config)

    def watch(self, every: str | None = None) -> StreamingQuery:
        """Replicate at a fixed polling interval until stopped."""
        return start_continuous_replication(
            self.source, self.warehouse, self.config, every or self.config.poll_interval
        )

    def ingest_feed(
        self,
        folder: str,
        every: str | None = None,
        max_files: int | None = None,
        keep_running: bool = False,
    ) -> StreamingQuery:
        """Stream JSON records from the feed files in ``folder`` into landing. In SCD2 mode, also refresh history."""
        max_bytes = None if max_files else self.config.batch_bytes
        feed_df = read_file_stream(
            self.warehouse.spark, folder, FEED_SCHEMA, max_files, max_bytes
        )
        return self.follow(
            feed_df, every or (self.config.poll_interval if keep_running else None)
        )

    def follow(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Ingest any streaming DataFrame of feed records, as ``ingest_feed`` does for files.

        Each table filter has its own checkpoint, so a table that is included later still gets its earlier records.
        """
        router = self._router()
        checkpoint = self.warehouse.checkpoint(
            f"feed_{crc32(repr(self.config.tables).encode()):08x}"
        )
        table_schemas = {
            table.landing_name.lower(): table.schema for table in router.catalog.tables
        }

        def refresh_history() -> None:
            if self.config.mode == SCD2:
                refresh_all(
                    self.warehouse,
                    discover_history_tables(self.warehouse, self.config, table_schemas),
                )

        return ingest_feed(feed_df, router, checkpoint, every, refresh_history)

    def retry_quarantine(self) -> DataFrame:
        """Load the quarantined records that now match the catalog, and return counts of those that remain."""
        self._router().retry_quarantine()
        return (
            self.warehouse.quarantine.read()
            .groupBy("source_table", "reason", "column_name")
            .count()
        )

    def backfill(self, steps: int = 20) -> RunReport:
        """Run the initial load of large tables in resumable steps."""

        def backfill_table(load: TableLoad) -> TableStatus:
            old_watermark = load.stored_watermark
            row_count = sum(step.rows_loaded for step in backfill(load, steps))
            return TableStatus(
                load.table.name,
                LOADED,
                row_count,
                old_watermark,
                watermark=load.stored_watermark,
            )

        return self._for_each("backfill", self._loads(), backfill_table)

    def resync(self) -> RunReport:
        """Reset the watermarks and run a full extract to recover missed changes."""
        return self._for_each("resync", self._loads(), TableLoad.resync)

    def refresh(self, full: bool = False) -> RunReport:
        """Refresh the history and current tables from every landing table."""
        landed_tables = [load.table for load in self._landed().values()]
        table_schemas = {
            table.landing_name.lower(): self.source.types_of(table)
            for table in landed_tables
        }
        return refresh_all(
            self.warehouse,
            discover_history_tables(self.warehouse, self.config, table_schemas),
            full,
        )

    def close_deleted(self) -> RunReport:
        """Write tombstones to close the history of keys that were hard-deleted from the source."""

        def write_tombstones(load: TableLoad) -> TableStatus:
            tables = load.history_tables()
            if tables.spec.delete_flag is None:
                return TableStatus(
                    load.table.name, SKIPPED, message="the table has no delete flag"
                )
            source_df = self.source.read(load.table.name)
            tombstone_hard_deletes(
                tables,
                source_df,
                load.table.origin[0],
                load.run_time,
                self.config.source_system,
            )
            return TableStatus(load.table.name, "closed")

        return self._for_each("close deleted keys", self._landed(), write_tombstones)

    def rollback(self, table: str, start: datetime, end: datetime) -> DataFrame:
        """Roll back a table's loads in a time range from landing, history and current, and count the remaining rows."""
        load = self._landed().get(table)
        if load is None:
            raise ValueError(f"no table {table} has landed")
        tables = load.history_tables()
        roll_back_loads(tables, start, end, table)
        return tables.counts()

    def recover_watermarks(self) -> DataFrame:
        """Rebuild the watermarks from the landing data after a crash or state loss."""
        landed = {
            name: (load.landing.read(), load.history_tables().spec)
            for name, load in self._landed().items()
        }
        watermarked = {
            name: (df, spec) for name, (df, spec) in landed.items() if spec.watermark
        }
        return recover_watermarks(self.warehouse.watermarks, watermarked)

    def compact(self) -> RunReport:
        """Compact each landing, unreadable-row and quarantine table into a single load, deduplicating landing rows."""
        if self.config.is_exact_mirror:
            raise ValueError(
                "a mirror holds one load already, and must keep the rows that its source repeats"
            )

        def compact_if_exists(table: StoredTable) -> None:
            if table.exists:
                table.compact(table.read())

        def compact_table(load: TableLoad) -> TableStatus:
            compact_landing(load.landing, load.history_tables().spec)
            compact_if_exists(self.warehouse.table(UNREADABLE, load.table.landing_name))
            return TableStatus(load.table.name, "compacted")

        compact_if_exists(self.warehouse.quarantine)
        return self._for_each("compact", self._landed(), compact_table)

    def validate(self) -> SuiteReport:
        """Validate the stored tables against the source."""
        return validate_schema(self.source, self.warehouse, self.config)

    def publish(self) -> list[str]:
        """Publish the stored tables as Spark catalog views that also reflect later loads."""
        return self.warehouse.publish_views()

    def sql(self, statement: str) -> DataFrame:
        """Query the stored tables as T, T_SCD2, T_CURRENT, T_ENRICHED, T_REJECTS and T_UNREADABLE."""
        for name, table in self.warehouse.views().items():
            if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", statement, re.IGNORECASE):
                table.read().createOrReplaceTempView(quote_identifier(name))
        return self.warehouse.spark.sql(statement)

    def superseded(self) -> list[str]:
        """List the files and directories that no table or job references any more, for a retention job."""
        return self.warehouse.superseded_paths() + find_stale_scratch_tables(
            self.warehouse.spark
        )

    def _router(self) -> FeedRouter:
        """Build a router for the current catalog. SCD2 mode lands fields as strings, since it hashes that form."""
        config = self.config
        options = {
            "tables": config.tables,
            "as_text": config.mode == SCD2,
            "isolate_failures": True,
        }
        router = FeedRouter(
            self.source.discover(),
            self.warehouse,
            config.mode,
            config.source_system,
            **options,
        )
        return router.migrated()

    def _loads(self) -> dict[str, TableLoad]:
        return discover_table_loads(self.source, self.warehouse, self.config)

    def _landed(self) -> dict[str, TableLoad]:
        return {
            name: load for name, load in self._loads().items() if load.landing.exists
        }

    def _for_each(
        self,
        job: str,
        loads: dict[str, TableLoad],
        task: Callable[[TableLoad], TableStatus],
    ) -> RunReport:
        return for_each_table(
            self.warehouse.spark, job, loads, lambda name: task(loads[name])
        )
