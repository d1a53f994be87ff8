"""Storage for each table's high watermark: the latest change timestamp extracted from it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, TimestampNTZType

from tidemark.files import VersionedDocument, escape_table_name, list_names, table_name
from tidemark.model import DEFAULT_WATERMARK, build_schema
from tidemark.runtime import run_in_parallel, create_local_df

STATE_SCHEMA = build_schema(
    table_name=StringType(),
    watermark_column=StringType(),
    max_value=TimestampNTZType(),
    committed_at=TimestampNTZType(),
)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention for all timestamps in this library."""
    return datetime.now(UTC).replace(tzinfo=None)


def _parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


class WatermarkStore:
    """Stores each table's watermark separately, so concurrent loads of different tables never block each other."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def get(self, table: str) -> datetime | None:
        """Return the table's watermark, or ``None`` if it was never set or has been cleared."""
        entry = self._revisions(table).latest()[1]
        return _parse_timestamp(entry["max_value"]) if entry else None

    def put(
        self,
        table: str,
        value: datetime | None,
        column: str = DEFAULT_WATERMARK,
        committed_at: datetime | None = None,
    ) -> None:
        """Store the table's watermark. Call this only after the rows it covers have been committed."""
        revisions = self._revisions(table)
        revision, previous_entry = revisions.latest()
        entry = {
            "watermark_column": column,
            "max_value": value.isoformat() if value else None,
            "committed_at": (committed_at or utc_now()).isoformat(),
            "times_cleared": (previous_entry["times_cleared"] if previous_entry else 0)
            + (value is None),
        }
        revisions.add(revision + 1, entry)

    def clear(self, table: str, column: str = DEFAULT_WATERMARK) -> None:
        """Reset the table's watermark so that its next load is a full extract."""
        self.put(table, None, column)

    def times_cleared(self, table: str) -> int:
        """Return the number of times the table's watermark has been reset."""
        entry = self._revisions(table).latest()[1]
        return entry["times_cleared"] if entry else 0

    def adopt(self, state_df: DataFrame) -> None:
        """Import watermarks from another loader's control table, which has one row per table in ``STATE_SCHEMA``."""
        run_in_parallel(
            self.spark,
            lambda row: self.put(
                row.table_name, row.max_value, row.watermark_column, row.committed_at
            ),
            state_df.collect(),
        )

    def read(self) -> DataFrame:
        """Return all watermark entries as a DataFrame with ``STATE_SCHEMA``."""
        rows = []
        for table in self._tables():
            if entry := self._revisions(table).latest()[1]:
                timestamps = _parse_timestamp(entry["max_value"]), _parse_timestamp(
                    entry["committed_at"]
                )
                rows.append((table, entry["watermark_column"], *timestamps))
        return create_local_df(self.spark, rows, STATE_SCHEMA)

    def superseded_paths(self) -> list[str]:
        """Return the paths of earlier watermark revisions, which a retention job may delete."""
        return [
            path
            for table in self._tables()
            for path in self._revisions(table).superseded()
        ]

    def _tables(self) -> list[str]:
        return [table_name(folder) for folder in list_names(self.spark, self.path)]

    def _revisions(self, table: str) -> VersionedDocument:
        return VersionedDocument(self.spark, f"{self.path}/{escape_table_name(table)}")
