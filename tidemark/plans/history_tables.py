"""Maintain the tables derived from a landing table: history, current state, rejected rows and enriched rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from time import time
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.config import ReplicationConfig
from tidemark.model import DEFAULT_WATERMARK, TableSpec, source_columns
from tidemark.operators.audit import count_history_versions
from tidemark.operators.enrich import enrich_customers
from tidemark.operators.landing import rejected_rows
from tidemark.operators.schema import cast_columns
from tidemark.plans.report import SKIPPED, RunReport, TableStatus, for_each_table
from tidemark.runtime import run_in_parallel, combine_summaries
from tidemark.scratch import scratch_scope
from tidemark.sinks.history_store import HistoryStore
from tidemark.sinks.table import ProgressMarker, StoredTable
from tidemark.sinks.warehouse import (
    CURRENT,
    ENRICHED,
    HISTORY,
    LANDING,
    REJECTS,
    Warehouse,
)

type _Load = Callable[[DataFrame, ProgressMarker], None]
type _Derivation = Callable[[DataFrame, TableSpec], DataFrame]


@dataclass(frozen=True)
class HistoryTables:
    """A landing table and its derived tables.

    Each derived table stores the last processed input revision together with its data. A refresh processes only
    later revisions, so it can be interrupted at any point and safely rerun.

    Attributes:
        keys: the key columns; defaults to the first column. An empty list treats all rows as versions of one record.
        watermark: the change timestamp column. If the table lacks it, the first ingestion time is used.
        types: the target types of columns that are ingested as strings.
        exact_hash: see ``TableSpec``.
        enrich: whether this is a customer table for which an enriched table is also maintained.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str] | None = None
    watermark: str | None = DEFAULT_WATERMARK
    types: StructType | None = None
    exact_hash: bool = False
    enrich: bool = False

    @classmethod
    def configured(
        cls,
        warehouse: Warehouse,
        name: str,
        config: ReplicationConfig,
        types: StructType | None = None,
    ) -> HistoryTables:
        """Create an instance from a replication config."""
        keys = config.keys_of(name)
        watermark_column = config.watermark_column
        return cls(
            warehouse,
            name,
            keys,
            watermark_column,
            types,
            config.exact_hash,
            config.enriches(name),
        )

    @property
    def landing(self) -> StoredTable:
        """The table of raw ingested rows."""
        return self.warehouse.landing(self.name)

    @property
    def history(self) -> StoredTable:
        """The table holding all versions of each key."""
        return self.warehouse.table(HISTORY, self.name)

    @property
    def current(self) -> StoredTable:
        """The table holding the latest version of each non-deleted key."""
        return self.warehouse.table(CURRENT, self.name)

    @property
    def rejects(self) -> StoredTable:
        """The table of invalid landing rows that cannot become versions."""
        return self.warehouse.table(REJECTS, self.name)

    @property
    def enriched(self) -> StoredTable:
        """The table holding one enriched row per landing row, if ``enrich`` is set."""
        return self.warehouse.table(ENRICHED, self.name)

    @property
    def spec(self) -> TableSpec:
        """The table spec inferred from the current landing schema."""
        return TableSpec.infer(
            self.landing.schema, self.keys, self.watermark, self.types, self.exact_hash
        )

    @property
    def landing_mark(self) -> ProgressMarker:
        """The progress marker for the latest landing revision. Its input ID changes with the columns, types or keys."""
        return ProgressMarker(
            f"{LANDING}-{crc32(repr((self.spec, self.landing.schema)).encode()):08x}",
            self.landing.revision,
        )

    def load(self, df: DataFrame, mark: ProgressMarker | None = None) -> None:
        """Append rows that already have load metadata to the landing table, then refresh the derived tables."""
        self.landing.append(df, mark)
        self.refresh()

    def refresh(self, full: bool = False) -> float:
        """Update the derived tables from landing and return the latency of the oldest pending load, in seconds.

        The tables are fully rebuilt if ``full`` is set, they do not exist, landing was replaced, or the columns or
        keys have changed, since adding a column changes every row hash.
        """
        spec, target_marker = self.spec, self.landing_mark
        pending_since = self.landing.oldest_load_after(
            self.current.position(LANDING) or 0
        )
        tasks = [
            partial(self._refresh_versions, spec),
            partial(self._follow, self.rejects, rejected_rows, spec),
        ]
        if self.enrich:
            tasks.append(
                partial(self._follow, self.enriched, _enrich_landed_rows, spec)
            )
        with scratch_scope(self.warehouse.spark):
            run_in_parallel(
                self.warehouse.spark, lambda task: task(target_marker, full), tasks
            )
        return time() - pending_since if pending_since else 0.0

    def lookup(self, *key_values: object) -> DataFrame:
        """Return the stored versions of one key, oldest first."""
        return HistoryStore(self.history, self.spec).lookup(key_values)

    def counts(self) -> DataFrame:
        """Return a single row of counts for the landing, rejects, history and current tables."""
        return combine_summaries(
            self.landing.read().selectExpr("count(*) AS landing_rows"),
            self.rejects.read().selectExpr("count(*) AS rejected_rows"),
            count_history_versions(self.history.read()),
            self.current.read().selectExpr("count(*) AS current_rows"),
        )

    def _catch_up(
        self,
        table: StoredTable,
        full_load: _Load,
        incremental_load: _Load,
        target_marker: ProgressMarker,
        full: bool,
    ) -> None:
        """Load unprocessed landing rows into ``table``, or all landing rows if it needs a full rebuild."""
        position = None if full else table.position(target_marker.input)
        if position == target_marker.position:
            return
        batch_df = None if position is None else self.landing.appended_since(position)
        if batch_df is None:
            full_load(self.landing.read(), target_marker)
        elif self.landing.partitions(after=position):
            incremental_load(batch_df, target_marker)
        else:
            table.advance(target_marker)

    def _follow(
        self,
        table: StoredTable,
        row_transform: _Derivation,
        spec: TableSpec,
        target_marker: ProgressMarker,
        full: bool,
    ) -> None:
        def with_transform(load: _Load) -> _Load:
            return lambda df, mark: load(row_transform(df, spec), mark)

        self._catch_up(
            table,
            with_transform(table.replace),
            with_transform(table.append),
            target_marker,
            full,
        )

    def _refresh_versions(
        self, spec: TableSpec, target_marker: ProgressMarker, full: bool
    ) -> None:
        store = HistoryStore(self.history, spec)
        self._catch_up(self.history, store.rebuild, store.merge, target_marker, full)
        store.update_current(
            self.current, ProgressMarker(LANDING, target_marker.position)
        )


def _enrich_landed_rows(landed: DataFrame, spec: TableSpec) -> DataFrame:
    return enrich_customers(cast_columns(landed, spec.columns))


def discover_history_tables(
    warehouse: Warehouse,
    config: ReplicationConfig,
    schemas: Mapping[str, StructType] | None = None,
) -> dict[str, HistoryTables]:
    """Find the landing tables included by ``config``. The result and ``schemas`` are keyed by lowercase table name."""
    table_names = filter(config.tables.admits, map(str.lower, warehouse.names(LANDING)))
    return {
        name: HistoryTables.configured(
            warehouse, name, config, (schemas or {}).get(name)
        )
        for name in table_names
    }


def refresh_all(
    warehouse: Warehouse, tables: Mapping[str, HistoryTables], full: bool = False
) -> RunReport:
    """Refresh the derived tables of each landing table, skipping those that have no source columns."""

    def refresh_table(name: str) -> TableStatus:
        if not source_columns(tables[name].landing.schema):
            return TableStatus(name, SKIPPED, message="the table has no source columns")
        return TableStatus(
            name, "refreshed", refresh_seconds=tables[name].refresh(full)
        )

    return for_each_table(warehouse.spark, "refresh history", tables, refresh_table)
