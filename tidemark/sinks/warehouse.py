"""The replication target: all stored tables and watermarks under one root folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.files import escape_table_name, list_names, table_name
from tidemark.runtime import run_in_parallel
from tidemark.sinks.publication import Publication, publish_view
from tidemark.sinks.table import StoredTable
from tidemark.sinks.watermarks import WatermarkStore

LANDING = "landing"
HISTORY = "history"
CURRENT = "current"
ENRICHED = "enriched"
OUTPUTS = "outputs"
# Landed rows that cannot become SCD2 versions, and rows that failed to land because of unparseable values.
REJECTS, UNREADABLE = "rejects", "unreadable"
# Recently landed keys and timestamps, the only state needed for lookback reads behind the watermark.
RECENT = "recent"
_VIEW_SUFFIXES = {
    OUTPUTS: "",
    LANDING: "",
    HISTORY: "_SCD2",
    CURRENT: "_CURRENT",
    ENRICHED: "_ENRICHED",
    REJECTS: "_REJECTS",
    UNREADABLE: "_UNREADABLE",
}
LAYERS = (*_VIEW_SUFFIXES, RECENT)
_PUBLISHED_LAYERS = (LANDING, HISTORY, CURRENT, ENRICHED)
# Row hashes make up half of a history table. Unlike Snappy, Zstandard compresses their hex digits to half the size.
_COMPRESSION = {HISTORY: "zstd"}


class Warehouse:
    """Tables organized by layer at ``<root>/<layer>/<NAME>``. Names are upper-cased, so they are case-insensitive.

    With a ``publication``, each commit to a landing, history, current or enriched table also updates the Spark catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, publication: Publication | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.publication = publication
        self.watermarks = WatermarkStore(spark, f"{self.root}/watermarks")

    def table(self, layer: str, name: str) -> StoredTable:
        """Return a handle to a table in ``layer``, whether or not the table exists yet."""
        on_change = (
            partial(self._publish_view, layer, name)
            if self.publication and layer in _PUBLISHED_LAYERS
            else None
        )
        path = f"{self.root}/{layer}/{escape_table_name(name.upper())}"
        return StoredTable(self.spark, path, on_change, _COMPRESSION.get(layer))

    def landing(self, name: str) -> StoredTable:
        """Return a landing table, which holds the raw source rows plus load metadata columns."""
        return self.table(LANDING, name)

    def output(self, name: str) -> StoredTable:
        """Return an output table, such as a report published by a job."""
        return self.table(OUTPUTS, name)

    @property
    def quarantine(self) -> StoredTable:
        """The table of feed records that failed to land, with the failure reason and raw payload."""
        return self.output("quarantine")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace an output table, and return its stored contents."""
        table = self.output(name)
        table.replace(df)
        return table.read()

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/checkpoints/{escape_table_name(stream_name)}"

    def names(self, layer: str) -> list[str]:
        """Return the upper-case names of the tables that exist in a layer."""
        candidate_names = map(
            table_name, list_names(self.spark, f"{self.root}/{layer}")
        )
        return [name for name in candidate_names if self.table(layer, name).exists]

    def views(self) -> dict[str, StoredTable]:
        """Return the tables keyed by SQL view name."""
        return {
            name + suffix: self.table(layer, name)
            for layer, suffix in _VIEW_SUFFIXES.items()
            for name in self.names(layer)
        }

    def publish_views(self) -> list[str]:
        """Refresh the catalog views of all tables in the published layers, including those with no recent changes."""
        if self.publication is None:
            raise ValueError("the warehouse has no schemas to publish its tables in")
        table_ids = [
            (layer, name) for layer in _PUBLISHED_LAYERS for name in self.names(layer)
        ]
        return run_in_parallel(
            self.spark,
            lambda table_id: self._publish_view(*table_id, self.table(*table_id)),
            table_ids,
        )

    def superseded_paths(self) -> list[str]:
        """List the files and folders that are no longer referenced. Deleting them is left to a retention job."""
        tables = [
            self.table(layer, name) for layer in LAYERS for name in self.names(layer)
        ]
        return [
            path
            for store in [*tables, self.watermarks]
            for path in store.superseded_paths()
        ]

    def _publish_view(self, layer: str, name: str, table: StoredTable) -> str:
        schema_name = (
            self.publication.landing_schema
            if layer == LANDING
            else self.publication.history_schema
        )
        return publish_view(table, schema_name, name + _VIEW_SUFFIXES[layer])
