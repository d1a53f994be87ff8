"""Replicate an entire schema in any replication mode.

Tables are discovered on every run and need no per-table configuration. Delivery is at-least-once: rows are committed
before their watermark, so an interrupted run may redeliver rows but never loses any. History deduplicates redeliveries.

Loads never alter values. A mirror uses the source's current types. An append widens the landing schema, or fails if the
change would be lossy. If a string cannot be parsed as its column's type, the entire row is quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.config import GOLD_MIRROR, SCD2, ReplicationConfig
from tidemark.functions.names import quote_identifiers
from tidemark.functions.times import instant
from tidemark.model import TableSpec, find_column, landing_schema
from tidemark.operators.extract import (
    filter_changed_since,
    classify_reread,
    watermark_time_expr,
)
from tidemark.operators.schema import (
    conform_to_schema,
    first_unparseable_column,
    add_load_columns,
)
from tidemark.operators.widening import is_lossless_widening, widen_schema
from tidemark.plans.history_tables import HistoryTables
from tidemark.plans.report import SKIPPED, RunReport, TableStatus, for_each_table
from tidemark.runtime import CONCURRENT_TABLES, get_setting
from tidemark.scratch import materialize
from tidemark.sinks.table import ProgressMarker, StoredTable
from tidemark.sinks.warehouse import RECENT, UNREADABLE, Warehouse
from tidemark.sinks.watermarks import utc_now
from tidemark.sources.base import Source
from tidemark.sources.catalog import SourceTable

LOADED, UNCHANGED = "loaded", "unchanged"


class LoadResult(NamedTuple):
    """The loaded and quarantined row counts of a load, and the latest change time across both."""

    rows: int = 0
    unreadable: int = 0
    newest: datetime | None = None

    @property
    def message(self) -> str | None:
        """The status message reporting quarantined rows, if there were any."""
        return (
            f"{self.unreadable} rows with unreadable text were set aside"
            if self.unreadable
            else None
        )


def replicate(
    source: Source,
    warehouse: Warehouse,
    config: ReplicationConfig,
    run_time: datetime | None = None,
) -> RunReport:
    """Replicate and report on each source table that matches the filter. ``run_time`` is stored as ``ingested_at``."""
    loads = discover_table_loads(source, warehouse, config, run_time)
    return for_each_table(
        warehouse.spark,
        f"replicate ({config.mode})",
        loads,
        lambda name: loads[name].run(),
    )


def discover_table_loads(
    source: Source,
    warehouse: Warehouse,
    config: ReplicationConfig,
    run_time: datetime | None = None,
    reads_per_table: int = 1,
) -> dict[str, TableLoad]:
    """Discover the source tables and return a ``TableLoad`` for each that matches the filter, keyed by table name.

    The source's connections are divided among the maximum number of concurrent reads.
    """
    run_time = run_time or utc_now()
    tables = [
        table for table in source.discover().tables if config.tables.admits(table.name)
    ]
    shared_source = source.shared_by(
        min(
            len(tables) * reads_per_table,
            get_setting(warehouse.spark, CONCURRENT_TABLES),
        )
    )
    return {
        table.name: TableLoad(shared_source, table, warehouse, config, run_time)
        for table in tables
    }


@dataclass(frozen=True)
class TableLoad:
    """The load of a single table within a replication run."""

    source: Source
    table: SourceTable
    warehouse: Warehouse
    config: ReplicationConfig
    run_time: datetime

    @property
    def landing(self) -> StoredTable:
        """The landing table for this source table."""
        return self.warehouse.landing(self.table.landing_name)

    @property
    def stored_watermark(self) -> datetime | None:
        """The table's currently stored watermark."""
        return self.warehouse.watermarks.get(self.table.name)

    def run(self, rebuild: bool = False) -> TableStatus:
        """Load the table in the configured mode. ``rebuild`` forces a full rather than incremental history refresh."""
        if self.table.columns == ():
            return TableStatus(
                self.table.name, SKIPPED, message="the catalog lists no columns"
            )
        if self.config.mode == GOLD_MIRROR:
            return self.mirror()
        status = self.reread()[0] if self.config.overlap else self.append_changes()
        if self.config.mode != SCD2:
            return status
        return replace(
            status, refresh_seconds=self.history_tables().refresh(full=rebuild)
        )

    def mirror(self) -> TableStatus:
        """Reload the full table, unless its watermark column shows no new changes."""
        name = self.table.name
        column = self.config.watermark_column
        previous_watermark = self.stored_watermark
        source_max = self.source.newest_change(name, column) if column else None
        if previous_watermark and source_max and source_max <= previous_watermark:
            return TableStatus(
                name, UNCHANGED, 0, previous_watermark, source_max, previous_watermark
            )
        source_df = self.source.read(name)
        has_watermark_column = find_column(source_df.columns, column) is not None
        if previous_watermark and has_watermark_column and source_max is None:
            return TableStatus(
                name, UNCHANGED, 0, previous_watermark, source_max, previous_watermark
            )
        result = self.land(source_df, replacing=self.config.replace)
        if has_watermark_column:
            self.store_watermark(source_max)
        watermark = source_max if has_watermark_column else previous_watermark
        return TableStatus(
            name,
            LOADED,
            result.rows,
            previous_watermark,
            source_max,
            watermark,
            message=result.message,
        )

    def append_changes(self) -> TableStatus:
        """Append the rows changed after the stored watermark, then advance it to their latest change time."""
        previous_watermark = self.stored_watermark
        changes_df = self.source.read_changed(
            self.table.name, self.config.watermark_column, previous_watermark
        )
        is_up_to_date = (
            previous_watermark is not None
            and self.landing.exists
            and changes_df.isEmpty()
        )
        return self._advance(
            previous_watermark, LoadResult() if is_up_to_date else self.land(changes_df)
        )

    def reread(self) -> tuple[TableStatus, DataFrame]:
        """Read with a lookback of ``overlap`` before the watermark, and append only the changes not yet in landing.

        Returns the table status and every row that was read, classified by ``_kind``.
        """
        column = self.config.watermark_column
        previous_watermark = self.stored_watermark
        read_from = (
            previous_watermark - self.config.overlap if previous_watermark else None
        )
        source_df = materialize(
            self.source.read_changed(self.table.name, column, read_from)
        )
        self._fit_landing(source_df.schema)
        keys = TableSpec.infer(
            source_df.schema, self.config.keys_of(self.table.name)
        ).keys
        landed_df = (
            self._landed_since(read_from, keys) if read_from else self.landing.read()
        )
        classified_df = materialize(
            classify_reread(
                source_df, landed_df, keys, column, previous_watermark, read_from
            )
        )
        new_df = classified_df.where("_kind != 'known'").drop("_kind")
        result = LoadResult() if new_df.isEmpty() else self.land(new_df)
        source_max = source_df.selectExpr(
            f"max({watermark_time_expr(source_df, column)})"
        ).first()[0]
        return (
            self._advance(previous_watermark, result._replace(newest=source_max)),
            classified_df,
        )

    def resync(self) -> TableStatus:
        """Clear the watermark and reload. Missing changes are backfilled into history and known ones deduplicated."""
        self.warehouse.watermarks.clear(self.table.name, self.config.watermark_column)
        return self.run(rebuild=True)

    def land(
        self, df: DataFrame, replacing: bool = False, mark: ProgressMarker | None = None
    ) -> LoadResult:
        """Add load metadata to source rows and write them to landing, collecting row counts during the write."""
        schema = (
            self._incoming_schema(df.schema)
            if replacing
            else self._fit_landing(df.schema)
        )
        batch_df = add_load_columns(
            df,
            self.config.source_system,
            *self.table.origin,
            self.config.mode,
            self.run_time,
        )
        is_parseable = lit(True)
        if (
            reject_column := first_unparseable_column(batch_df.schema, schema)
        ) is not None:
            batch_df = materialize(batch_df)
            is_parseable = reject_column.isNull()
            self._set_aside(
                batch_df.where(~is_parseable).withColumn(
                    "reject_column", reject_column
                ),
                mark,
            )

        column = find_column(df.columns, self.config.watermark_column)
        changed_at = F.expr(
            watermark_time_expr(df, column) if column else instant(None)
        )
        agg_exprs = count_if(is_parseable), count_if(~is_parseable), F.max(changed_at)
        metrics = [
            expr.alias(name)
            for expr, name in zip(agg_exprs, LoadResult._fields, strict=True)
        ]
        if self.landing.covers(mark):
            return LoadResult(*batch_df.agg(*metrics).first())
        observation = Observation()
        conformed_df = conform_to_schema(
            batch_df.observe(observation, *metrics).where(is_parseable), schema
        )
        if replacing:
            self.landing.replace(conformed_df)
        else:
            self.landing.append(conformed_df, mark)
        return LoadResult(**observation.get)

    def store_watermark(self, value: datetime | None) -> None:
        """Store the table's watermark."""
        self.warehouse.watermarks.put(
            self.table.name, value, self.config.watermark_column, self.run_time
        )

    def history_tables(self) -> HistoryTables:
        """Return the tables derived from this one. Columns landed as strings are cast back to their source types."""
        source_types = self.source.types_of(self.table)
        return HistoryTables.configured(
            self.warehouse, self.table.landing_name, self.config, source_types
        )

    def _incoming_schema(self, source_schema: StructType) -> StructType:
        """Build the landing schema, using catalog types for string columns and wherever the cast is lossless."""
        fields_by_name = {field.name.lower(): field for field in self.table.schema}
        for field in source_schema:
            declared_field = fields_by_name.setdefault(field.name.lower(), field)
            if field.dataType != StringType() and not is_lossless_widening(
                declared_field.dataType, field.dataType
            ):
                fields_by_name[field.name.lower()] = StructField(
                    declared_field.name, field.dataType
                )
        return landing_schema(StructType(list(fields_by_name.values())))

    def _fit_landing(self, source_schema: StructType) -> StructType:
        """Create the landing table, or add and widen columns to fit ``source_schema``, and return its schema."""
        incoming_schema = self._incoming_schema(source_schema)
        if self.landing.create(incoming_schema):
            return incoming_schema
        widened_schema = widen_schema(self.landing.schema, incoming_schema)
        self.landing.alter(widened_schema)
        return widened_schema

    def _set_aside(self, rejected_df: DataFrame, mark: ProgressMarker | None) -> None:
        if not rejected_df.isEmpty():
            quarantine = self.warehouse.table(UNREADABLE, self.table.landing_name)
            if not quarantine.create(rejected_df.schema):
                quarantine.alter(widen_schema(quarantine.schema, rejected_df.schema))
            quarantine.append(rejected_df, mark)

    def _landed_since(self, start: datetime, keys: Sequence[str]) -> DataFrame:
        """Return the keys and change times of landed rows that changed from approximately ``start`` onward.

        These are cached in a small, incrementally updated table to avoid a full scan of landing on every poll. A full
        scan is only needed on first use, after landing is rewritten, or when ``start`` moves earlier.
        """
        cache_table = self.warehouse.table(RECENT, self.table.landing_name)
        column = self.config.watermark_column
        cache_columns = quote_identifiers(
            dict.fromkeys(map(str.lower, [*keys, column]))
        )
        landing_df = self.landing.read().select(*cache_columns)
        revision_marker = ProgressMarker(
            f"landing {landing_df.schema.simpleString()}", self.landing.revision
        )
        lookback_marker = ProgressMarker(
            "reach", (datetime.max - start) // timedelta(microseconds=1)
        )
        cached_revision = (
            cache_table.position(revision_marker.input)
            if cache_table.covers(lookback_marker)
            else None
        )
        if cached_revision != revision_marker.position:
            new_df = (
                None
                if cached_revision is None
                else self.landing.appended_since(cached_revision)
            )
            updated_df = (
                landing_df
                if new_df is None
                else cache_table.read().union(new_df.select(*cache_columns))
            )
            cache_table.replace(
                filter_changed_since(
                    updated_df, column, start - timedelta(milliseconds=1)
                ),
                revision_marker,
                lookback_marker,
            )
        return cache_table.read()

    def _advance(
        self, previous_watermark: datetime | None, result: LoadResult
    ) -> TableStatus:
        should_advance = result.newest is not None and (
            previous_watermark is None or result.newest > previous_watermark
        )
        if should_advance:
            self.store_watermark(result.newest)
        watermark = result.newest if should_advance else previous_watermark
        status = TableStatus(
            self.table.name,
            LOADED,
            result.rows,
            previous_watermark,
            result.newest,
            watermark,
        )
        return replace(status, message=result.message)
