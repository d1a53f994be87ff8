"""Replication run configuration. It is validated on construction, so an invalid run fails before writing anything."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, upper

from tidemark.model import DEFAULT_WATERMARK

GOLD_MIRROR, CDC, SCD2 = MODES = ("gold_mirror", "cdc", "scd2")
DEFAULT_SOURCE_SYSTEM = "SOURCE_DW"
TARGET_LAG = timedelta(minutes=5)


def _listed(names: str) -> set[str]:
    return {name.strip().upper() for name in names.split(",")} - {""}


def matches_like_pattern(name: str, pattern: str) -> bool:
    """Return whether a name matches a SQL ``LIKE`` pattern, using backslash as the escape character."""
    wildcards = {"%": ".*", "_": "."}
    parts = [
        wildcards.get(token) or re.escape(token[-1])
        for token in re.findall(r"\\?.", pattern, re.DOTALL)
    ]
    return re.fullmatch("".join(parts), name, re.DOTALL) is not None


@dataclass(frozen=True)
class TableFilter:
    """Selects the tables to replicate.

    Attributes:
        include: comma-separated table names, case-insensitive. If non-empty, ``exclude`` is ignored.
        exclude: comma-separated table names to skip, case-insensitive.
        pattern: a SQL ``LIKE`` pattern that every table name must match.
        schemas: a ``LIKE`` pattern for the schemas to discover, instead of only the source's schema. Tables are then
            named ``schema.table``. Both lists accept qualified names; an unqualified name matches in every schema.
    """

    include: str = ""
    exclude: str = ""
    pattern: str = "%"
    schemas: str | None = None

    def spellings(self, table: str) -> list[str]:
        """Return the names the config may use for a table: its full name, then its unqualified name."""
        return [table, table.split(".", 1)[-1] if self.schemas else table]

    def admits(self, table: str) -> bool:
        """Return whether the table passes the filter."""
        included = _listed(self.include)
        names = self.spellings(table)
        is_listed = not (included or _listed(self.exclude)).isdisjoint(
            map(str.upper, names)
        )
        return matches_like_pattern(names[-1], self.pattern) and is_listed == bool(
            included
        )

    def admits_record(self) -> Column:
        """Return the filter as a predicate on the ``source_schema`` and ``source_table`` columns of feed records."""
        included = _listed(self.include)
        table = col("source_table")
        names = sorted(included or _listed(self.exclude))
        full_name = concat_ws(".", "source_schema", table) if self.schemas else table
        is_listed = upper(full_name).isin(names) | upper(table).isin(names)
        matches = col("source_schema").like(self.schemas or "%") & table.like(
            self.pattern
        )
        return matches & (is_listed == bool(included))


@dataclass(frozen=True)
class ReplicationConfig:
    """Configuration for replicating a schema.

    Attributes:
        mode: ``gold_mirror`` does a full reload, ``cdc`` appends rows past a watermark, and ``scd2``
            does the same as ``cdc`` and then refreshes the history and current tables.
        watermark_column: required by ``cdc`` and ``scd2``. ``gold_mirror`` uses it for change detection: a table is
            reloaded only if the column's maximum increased. ``None`` reloads every table on every run.
        tables: the filter applied to discovered tables.
        source_system: the value of the ``source_system`` load metadata column.
        replace: whether a mirror run overwrites its target; if false, it appends the full extract.
        overlap: the lookback window before the watermark, re-read to capture late-committing changes.
        keys: key columns for tables that are not keyed by their first column.
        exact_hash: whether a change between null and empty string, or in which column has a ``|``, is a new version.
        enrich: comma-separated customer tables for which ``scd2`` mode also maintains an enriched table.
        target_lag: the poll interval for continuous replication, and the target latency from landing to history.
        batch_bytes: the approximate maximum size of one feed stream micro-batch.
    """

    mode: str = SCD2
    watermark_column: str | None = DEFAULT_WATERMARK
    tables: TableFilter = TableFilter()
    source_system: str = DEFAULT_SOURCE_SYSTEM
    replace: bool = True
    overlap: timedelta = timedelta(0)
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    exact_hash: bool = False
    enrich: str = ""
    target_lag: timedelta = TARGET_LAG
    batch_bytes: int = 2 * 1024**3

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        if self.mode != GOLD_MIRROR and not (self.watermark_column or "").strip():
            raise ValueError(f"mode {self.mode!r} needs a watermark column")
        if self.overlap < timedelta(0):
            raise ValueError("overlap must not be negative")
        if self.target_lag <= timedelta(0) or self.batch_bytes <= 0:
            raise ValueError("target lag and bytes per batch must be positive")
        if _listed(self.enrich) and self.mode != SCD2:
            raise ValueError(f"enrichment needs mode {SCD2!r}")

    @property
    def poll_interval(self) -> str:
        """The target lag as a streaming trigger interval."""
        return f"{self.target_lag // timedelta(milliseconds=1)} milliseconds"

    @property
    def is_exact_mirror(self) -> bool:
        """Whether each landing table is an exact snapshot of its source as of the last load."""
        return self.mode == GOLD_MIRROR and self.replace

    def keys_of(self, table: str) -> Sequence[str] | None:
        """Return a table's configured key columns, or ``None`` if it is keyed by its first column."""
        keys_by_table = {name.upper(): keys for name, keys in self.keys.items()}
        names = map(str.upper, self.tables.spellings(table))
        return next(
            (keys_by_table[name] for name in names if name in keys_by_table), None
        )

    def enriches(self, table: str) -> bool:
        """Return whether enrichment is enabled for the table."""
        return not _listed(self.enrich).isdisjoint(
            map(str.upper, self.tables.spellings(table))
        )
