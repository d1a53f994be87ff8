"""A plain Parquet table with atomic commits.

Spark writes each load to a new folder, with a subfolder per partition if the data has partition columns. A small
manifest then lists the folders that make up the table, and a read is a single scan of those folders. Readers therefore
see either the old or the new snapshot, never a mix, and an interrupted job leaves only an orphaned folder. Stored rows
are never overwritten or deleted, so an existing DataFrame keeps reading its original snapshot. A table supports only
one writer at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from time import time
from typing import NamedTuple
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.files import (
    NO_SUCCESS_FILE_OPTIONS,
    VersionedDocument,
    qualify_path,
    list_names,
    resolve_hadoop_path,
    list_partition_folders,
)
from tidemark.functions.names import quote_identifier
from tidemark.functions.text import encode_lossless
from tidemark.operators.schema import conform_to_schema, with_derived_columns
from tidemark.runtime import estimate_input_bytes, create_local_df

# Data is partitioned by whichever of these integer columns it contains. They are not part of the table schema.
PERIOD, FIRST_KEY, LAST_KEY = PARTITION_COLUMNS = ("_period", "_first_key", "_last_key")
# A partition that accumulates more folders than this is compacted into a single folder.
MAX_FOLDERS_PER_PARTITION = 32
_LOAD_COLUMN = "_load"
# Upper bound on the size of an empty load, allowing for the Parquet footer of a very wide table.
_MAX_EMPTY_BYTES = 64 * 1024


class ProgressMarker(NamedTuple):
    """A table's offset in an input. It is committed with a load, so loads at or before that offset can be skipped."""

    input: str
    position: int


class Partition(NamedTuple):
    """Partition column values. An unpartitioned table is treated as one partition with the default values."""

    period: int = 0
    first_key: int = -(2**63)
    last_key: int = 2**63 - 1


class _DataFolder(NamedTuple):
    """A folder of Parquet files. ``name`` is relative to the table's data folder, or a full path if external."""

    name: str
    revision: int
    stored_at: float

    @property
    def load(self) -> str:
        """The ID of the load that wrote the folder: revision, schema checksum and random suffix. Empty if external."""
        return (
            self.name.split("/")[0].removeprefix(f"{_LOAD_COLUMN}=")
            if self.name.startswith(_LOAD_COLUMN)
            else ""
        )

    @property
    def values(self) -> dict[str, int]:
        """The partition values parsed from the folder path, keyed by column name."""
        segments = (
            segment.split("=") for segment in self.name.split("/")[1:] if self.load
        )
        return {column: int(value) for column, value in segments}

    @property
    def partition(self) -> Partition:
        """The partition this folder belongs to."""
        return Partition(
            **{column.removeprefix("_"): value for column, value in self.values.items()}
        )


@dataclass(frozen=True)
class _TableSnapshot:
    """The table metadata committed in one revision."""

    revision: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[_DataFolder] = field(default_factory=list)
    replaced_at: int = 0
    marks: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def covers(self, mark: ProgressMarker | None) -> bool:
        return (
            mark is not None
            and mark.input in self.marks
            and self.marks[mark.input] >= mark.position
        )


def _stored_schema(schema: StructType) -> dict:
    return (
        StructType(
            [column for column in schema if column.name not in PARTITION_COLUMNS]
        )
        .toNullable()
        .jsonValue()
    )


class StoredTable:
    """A table at ``path`` that is updated through atomic commits. ``on_change`` is called after each commit.

    ``compression`` sets the Parquet codec for new files and defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_change: Callable[[StoredTable], None] | None = None,
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._on_change = on_change
        self._compression = compression
        self._revisions = VersionedDocument(spark, f"{path}/revisions")

    @property
    def revision(self) -> int:
        """The number of commits so far, or 0 if the table does not exist."""
        return self._revisions.latest()[0]

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self.revision > 0

    @property
    def schema(self) -> StructType:
        """The current table schema."""
        return self._existing().columns

    def position(self, input_name: str) -> int | None:
        """Return the last committed offset for an input, if any."""
        return self._latest().marks.get(input_name)

    def covers(self, mark: ProgressMarker | None) -> bool:
        """Return whether the load with this progress marker has already been committed."""
        return mark is not None and self._latest().covers(mark)

    def partitions(self, after: int = 0) -> set[Partition]:
        """Return the non-empty partitions, optionally only those written to since revision ``after``."""
        return {
            folder.partition
            for folder in self._latest().folders
            if folder.revision > after
        }

    def oldest_load_after(self, revision: int) -> float | None:
        """Return the earliest write time of rows added after ``revision``, in epoch seconds, or ``None`` if none."""
        return min(
            (
                folder.stored_at
                for folder in self._latest().folders
                if folder.revision > revision
            ),
            default=None,
        )

    def locations(self) -> list[list[str]]:
        """Return the paths of the table's data folders, grouped by file schema."""
        paths_by_schema: dict[tuple[str, ...], list[str]] = {}
        for folder in self._existing().folders:
            paths_by_schema.setdefault(tuple(folder.load.split("-")[1:2]), []).append(
                self._location(folder)
            )
        return list(paths_by_schema.values())

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Pruning happens before file listing."""
        return self.scan(partitions).drop(*PARTITION_COLUMNS)

    def scan(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Like ``read``, but include the partition columns of the scanned folders."""
        snapshot = self._existing()
        selected_folders = [
            folder
            for folder in snapshot.folders
            if partitions is None or folder.partition in partitions
        ]
        return self._scan(selected_folders, snapshot.columns).drop(_LOAD_COLUMN)

    def appended_since(self, revision: int) -> DataFrame | None:
        """Return the rows appended after ``revision``, or ``None`` if rows have since been replaced or deleted."""
        snapshot = self._existing()
        if snapshot.replaced_at > revision:
            return None
        appended_folders = [
            folder for folder in snapshot.folders if folder.revision > revision
        ]
        return self._scan(appended_folders, snapshot.columns).drop(
            _LOAD_COLUMN, *PARTITION_COLUMNS
        )

    def create(self, schema: StructType) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if self.exists:
            return False
        self._publish(_TableSnapshot(schema=_stored_schema(schema)))
        return True

    def adopt(self, location: str, schema: StructType) -> None:
        """Create the table from existing external Parquet files, which are read in place and never modified."""
        if self.exists:
            raise FileExistsError(f"there is a table at {self.path} already")
        external_folder = _DataFolder(qualify_path(self.spark, location), 1, time())
        self._publish(
            _TableSnapshot(schema=_stored_schema(schema), folders=[external_folder])
        )

    def alter(self, schema: StructType) -> None:
        """Evolve the table to ``schema``, which may only add columns or widen types.

        When reading old files, Spark fills added columns with nulls and widens numeric types. Data is therefore only
        rewritten when a column changes to string.
        """
        snapshot = self._existing()
        if _stored_schema(schema) == snapshot.schema:
            return
        string_conversions = {
            column.name: encode_lossless(quote_identifier(column.name), column.dataType)
            for column in snapshot.columns
            if column.dataType != schema[column.name].dataType == StringType()
        }
        if string_conversions and snapshot.folders:
            self.compact(
                conform_to_schema(
                    with_derived_columns(self.read(), **string_conversions), schema
                )
            )
        else:
            self._publish(replace(snapshot, schema=_stored_schema(schema)))

    def replace(self, df: DataFrame, *marks: ProgressMarker | None) -> None:
        """Replace the table's data and schema with those of ``df``, discarding earlier progress markers."""
        revision = self.revision
        self._load(
            _TableSnapshot(
                revision, _stored_schema(df.schema), replaced_at=revision + 1
            ),
            df,
            marks,
        )

    def compact(self, df: DataFrame, *marks: ProgressMarker) -> None:
        """Rewrite the table's contents as ``df``, keeping its progress markers so earlier loads are not reapplied."""
        self.replace(
            df, *map(ProgressMarker._make, self._latest().marks.items()), *marks
        )

    def advance(self, *marks: ProgressMarker | None) -> None:
        """Commit progress markers without changing any data."""
        self._publish(self._existing(), marks)

    def append(self, df: DataFrame, mark: ProgressMarker | None = None) -> None:
        """Append ``df``, conformed to the table schema. The first load creates the table."""
        self.overwrite((), df, mark)

    def overwrite(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        *marks: ProgressMarker | None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``. No-op if the first marker is already committed."""
        snapshot = self._latest()
        if marks and snapshot.covers(marks[0]):
            return
        if not snapshot.revision:
            snapshot = replace(snapshot, schema=_stored_schema(df.schema))
        partition_fields = [
            column for column in df.schema if column.name in PARTITION_COLUMNS
        ]
        dropped_folders = [
            folder for folder in snapshot.folders if folder.partition in partitions
        ]
        snapshot = self._exchange(
            snapshot,
            dropped_folders,
            conform_to_schema(df, StructType([*snapshot.columns, *partition_fields])),
            marks,
        )

        folder_counts = Counter(
            folder.partition for folder in snapshot.folders if partition_fields
        )
        if folders_to_compact := [
            folder
            for folder in snapshot.folders
            if folder_counts[folder.partition] > MAX_FOLDERS_PER_PARTITION
        ]:
            compaction_df = self._scan(folders_to_compact, snapshot.columns).drop(
                _LOAD_COLUMN
            )
            self._exchange(
                snapshot,
                folders_to_compact,
                compaction_df.hint(
                    "rebalance", *[column.name for column in partition_fields]
                ),
            )

    def remove(self, condition: str) -> bool:
        """Delete rows matching ``condition`` by rewriting the loads that contain them. Return whether any did."""
        snapshot = self._existing()
        load_id_expr = (
            rf"regexp_extract(input_file_name(), r'/data/{_LOAD_COLUMN}=([^/]+)')"
        )
        load_ids = {
            load_id
            for (load_id,) in self.read()
            .where(condition)
            .selectExpr(load_id_expr)
            .distinct()
            .collect()
        }
        if affected_folders := [
            folder for folder in snapshot.folders if folder.load in load_ids
        ]:
            remaining_df = (
                self._scan(affected_folders, snapshot.columns)
                .drop(_LOAD_COLUMN)
                .where(f"({condition}) IS NOT TRUE")
            )
            self._exchange(snapshot, affected_folders, remaining_df)
        return bool(affected_folders)

    def superseded_paths(self) -> list[str]:
        """Return the paths that a retention job may delete once no reader is using an earlier snapshot."""
        snapshot = self._latest()
        data_path = f"{self.path}/data"
        active_names = {folder.name for folder in snapshot.folders}
        partition_depths = {f.load: len(f.values) for f in snapshot.folders}
        candidate_names = [
            "/".join([name, *segments])
            for name in list_names(self.spark, data_path)
            if int((load_id := name.removeprefix(f"{_LOAD_COLUMN}="))[:12])
            <= snapshot.revision
            for segments in list_partition_folders(
                self.spark, f"{data_path}/{name}", partition_depths.get(load_id, 0)
            )
        ]
        return [
            f"{data_path}/{name}"
            for name in candidate_names
            if name not in active_names
        ] + self._revisions.superseded()

    def _latest(self) -> _TableSnapshot:
        revision, manifest = self._revisions.latest()
        if manifest is None:
            return _TableSnapshot()
        return _TableSnapshot(
            **manifest
            | {
                "revision": revision,
                "folders": [_DataFolder(*entry) for entry in manifest["folders"]],
            }
        )

    def _existing(self) -> _TableSnapshot:
        if not (snapshot := self._latest()).revision:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return snapshot

    def _location(self, folder: _DataFolder) -> str:
        return f"{self.path}/data/{folder.name}" if folder.load else folder.name

    def _scan(self, folders: list[_DataFolder], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        if partition_fields := [
            StructField(column, LongType()) for column in folders[0].values
        ]:
            partitioned_schema = StructType(
                [*schema, StructField(_LOAD_COLUMN, StringType()), *partition_fields]
            )
            reader = reader.schema(partitioned_schema).option(
                "basePath", f"{self.path}/data"
            )
        return reader.parquet(*map(self._location, folders))

    def _exchange(
        self,
        snapshot: _TableSnapshot,
        dropped_folders: list[_DataFolder],
        df: DataFrame,
        marks: Iterable[ProgressMarker | None] = (),
    ) -> _TableSnapshot:
        if dropped_set := set(dropped_folders):
            remaining_folders = [
                folder for folder in snapshot.folders if folder not in dropped_set
            ]
            snapshot = replace(
                snapshot, folders=remaining_folders, replaced_at=snapshot.revision + 1
            )
        return self._load(snapshot, df, marks)

    def _load(
        self,
        snapshot: _TableSnapshot,
        df: DataFrame,
        marks: Iterable[ProgressMarker | None],
    ) -> _TableSnapshot:
        """Write ``df`` and commit ``snapshot`` with the new folders added. An empty load leaves no folder behind."""
        load_folder = f"{_LOAD_COLUMN}={snapshot.revision + 1:012d}-{crc32(repr(snapshot.schema).encode()):08x}-{uuid4().hex}"
        path = f"{self.path}/data/{load_folder}"
        partition_columns = [
            column for column in PARTITION_COLUMNS if column in df.columns
        ]
        if snapshot.folders and partition_columns != list(snapshot.folders[0].values):
            raise ValueError(
                f"the rows are not partitioned like those that stay in {self.path}"
            )
        df.write.options(**NO_SUCCESS_FILE_OPTIONS).partitionBy(
            *partition_columns
        ).parquet(path, compression=self._compression)
        folder_names = [
            "/".join([load_folder, *segments])
            for segments in list_partition_folders(
                self.spark, path, len(partition_columns)
            )
        ]
        new_folders = [
            _DataFolder(name, snapshot.revision + 1, time()) for name in folder_names
        ]
        if not new_folders or (
            not partition_columns
            and self._is_empty(self._scan(new_folders, snapshot.columns))
        ):
            file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            new_folders = []
        return self._publish(
            replace(snapshot, folders=[*snapshot.folders, *new_folders]), marks
        )

    @staticmethod
    def _is_empty(df: DataFrame) -> bool:
        return estimate_input_bytes(df) <= _MAX_EMPTY_BYTES and df.isEmpty()

    def _publish(
        self, snapshot: _TableSnapshot, marks: Iterable[ProgressMarker | None] = ()
    ) -> _TableSnapshot:
        snapshot = replace(
            snapshot,
            revision=snapshot.revision + 1,
            marks=snapshot.marks | dict(filter(None, marks)),
        )
        self._revisions.add(snapshot.revision, asdict(snapshot))
        if self._on_change:
            self._on_change(self)
        return snapshot
