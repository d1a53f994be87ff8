"""SCD2 history storage, partitioned so that refresh cost scales with batch size rather than history size.

Open and closed versions are stored separately. Both are partitioned by key range, and closed versions also by the month
in which they ended. An in-order change reads and rewrites the open versions in its range, and appends the version it
closes. Only a late-arriving row triggers a read of closed partitions: those in its key range, from its month onward.
Of these, only partitions in which a version actually changes are rewritten.

Output is shuffled once, by key range. The task that sequences or replaces a key's versions also writes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from tidemark.functions.names import quote_identifiers
from tidemark.model import DELETE_FLAG, TableSpec
from tidemark.operators.history import (
    build_history,
    history_columns,
    prepare_incoming_versions,
    rebuild_affected_versions,
    get_affected_versions,
)
from tidemark.operators.schema import conform_to_schema, with_derived_columns
from tidemark.operators.skew import first_row_per_key, salted_join
from tidemark.runtime import repartition_by_range, create_local_df
from tidemark.scratch import materialize, materialize_if_large
from tidemark.sinks.layout import KeyRanges, cluster_for_write, sort_within_partitions
from tidemark.sinks.table import (
    FIRST_KEY,
    LAST_KEY,
    PERIOD,
    ProgressMarker,
    Partition,
    StoredTable,
)

# Period partition value for open versions. Closed versions use their end month as yyyyMM, e.g. 202506.
OPEN_PERIOD = 0
_FOLLOWED = "history"


def _year_month_expr(timestamp_column: str) -> str:
    return f"100L * year({timestamp_column}) + month({timestamp_column})"


def _period(prefix: str = "") -> str:
    return f"IF({prefix}is_current, {OPEN_PERIOD}L, {_year_month_expr(f'{prefix}effective_to')})"


def _filter_open_partitions(partitions: set[Partition]) -> set[Partition]:
    return {partition for partition in partitions if partition.period == OPEN_PERIOD}


def _placed(versions: DataFrame, ranges: KeyRanges) -> DataFrame:
    return ranges.label(with_derived_columns(versions, **{PERIOD: _period()}))


@dataclass(frozen=True)
class HistoryStore:
    """The SCD2 history of the source table described by ``spec``, persisted in ``table``."""

    table: StoredTable
    spec: TableSpec

    def rebuild(
        self, landing_df: DataFrame, marker: ProgressMarker | None = None
    ) -> None:
        """Rebuild the full history from all landing rows, replacing the stored table."""
        ranges = KeyRanges.of(self.spec.key_columns).split_for(
            conform_to_schema(landing_df, self.spec.key_columns)
        )
        versions = build_history(landing_df, self.spec, in_key_ranges=True)
        self.table.replace(
            sort_within_partitions(_placed(versions, ranges), self.spec.keys), marker
        )

    def merge(self, batch_df: DataFrame, marker: ProgressMarker | None = None) -> None:
        """Merge a batch of new landing rows into the history. The result is equivalent to a full rebuild."""
        spec = self.spec
        all_partitions = self.table.partitions()
        ranges, (incoming_df, earliest_per_key) = KeyRanges.of(
            spec.key_columns, all_partitions
        ), prepare_incoming_versions(batch_df, spec)
        open_partitions = ranges.holding(
            _filter_open_partitions(all_partitions), earliest_per_key
        )
        affected_df, scanned_partitions = self._tails(
            all_partitions, open_partitions, earliest_per_key, ranges
        )
        changes_df = materialize(
            rebuild_affected_versions(affected_df, incoming_df, spec)
        )

        periods_expr = (
            f"explode(array({_period('_was.')}, IF(is_current, {OPEN_PERIOD}L, NULL)))"
        )
        affected_partitions = self._among(
            scanned_partitions,
            changes_df.selectExpr(periods_expr, ranges.number),
            ranges,
        )
        updates_df = changes_df.drop("_was")
        merge_keys = [*spec.keys, "version"]
        combined_df = with_derived_columns(
            self.table.read(affected_partitions), _new="false"
        ).unionByName(with_derived_columns(updates_df, _new="true"))
        merged_df = first_row_per_key(
            repartition_by_range(combined_df, quote_identifiers(merge_keys)),
            merge_keys,
            [desc("_new")],
        ).drop("_new")
        sizing_df = self.table.read(affected_partitions & open_partitions).unionByName(
            updates_df
        )
        self.table.overwrite(
            affected_partitions,
            sort_within_partitions(
                _placed(merged_df, ranges.split_for(sizing_df)), spec.keys
            ),
            marker,
        )

    def rebuild_keys(
        self,
        keys_df: DataFrame,
        landing_df: DataFrame,
        marker: ProgressMarker | None = None,
    ) -> None:
        """Rebuild the history of the distinct keys in ``keys_df``. ``landing_df`` must hold all their landing rows."""
        all_partitions = self.table.partitions()
        key_names = self.spec.keys
        ranges = KeyRanges.of(self.spec.key_columns, all_partitions)
        existing_versions = salted_join(
            self.table.read(ranges.holding(all_partitions, keys_df)),
            keys_df,
            key_names,
            "left_semi",
            null_safe=True,
        )
        affected_partitions = self._among(
            all_partitions,
            existing_versions.selectExpr(_period(), ranges.number),
            ranges,
        )
        unaffected_df = salted_join(
            self.table.read(affected_partitions),
            keys_df,
            key_names,
            "left_anti",
            null_safe=True,
        )
        merged_df = unaffected_df.unionByName(build_history(landing_df, self.spec))
        self.table.overwrite(
            affected_partitions,
            cluster_for_write(_placed(merged_df, ranges), key_names),
            marker,
        )

    def open_versions(self) -> DataFrame:
        """Return the latest version of every key, including deleted keys."""
        return self.table.read(_filter_open_partitions(self.table.partitions()))

    def lookup(self, key_values: Sequence[object]) -> DataFrame:
        """Return all versions of one key, oldest first.

        The scan is pruned to the key's range, and sorted files allow page skipping.
        """
        key_df = create_local_df(self.table.spark, [key_values], self.spec.key_columns)
        ranges = KeyRanges.of(self.spec.key_columns)
        range_key = key_df.selectExpr(ranges.point).first()[0] if self.spec.keys else 0
        matching_partitions = {
            part
            for part in self.table.partitions()
            if part.first_key <= range_key <= part.last_key
        }
        versions = self.table.scan(matching_partitions)
        if FIRST_KEY in versions.columns:
            versions = versions.where(
                f"{FIRST_KEY} <= {range_key}L AND {LAST_KEY} >= {range_key}L"
            )
        for name, value in zip(
            quote_identifiers(self.spec.keys), key_values, strict=True
        ):
            versions = versions.where(col(name).eqNullSafe(value))
        return versions.select(*quote_identifiers(history_columns(self.spec))).orderBy(
            "version"
        )

    def update_current(
        self, current_table: StoredTable, marker: ProgressMarker | None = None
    ) -> None:
        """Refresh a current-state table. It shares the open versions' key ranges, so only changed ranges are copied."""
        history_marker = ProgressMarker(_FOLLOWED, self.table.revision)
        synced_revision = current_table.position(_FOLLOWED)
        if synced_revision == history_marker.position:
            return
        open_partitions = _filter_open_partitions(self.table.partitions())
        changed_partitions = open_partitions & self.table.partitions(
            after=synced_revision or 0
        )
        stale_partitions = current_table.partitions() - (
            open_partitions - changed_partitions
        )
        if synced_revision and not (changed_partitions or stale_partitions):
            current_table.advance(history_marker, marker)
            return
        versions = self.table.scan(changed_partitions)
        if not changed_partitions:
            versions = KeyRanges.of(self.spec.key_columns).label(versions)
        active_df = versions.where(f"NOT {DELETE_FLAG}").select(
            *quote_identifiers(self.spec.value_columns), FIRST_KEY, LAST_KEY
        )
        if changed_partitions == open_partitions:
            current_table.replace(active_df, history_marker, marker)
        else:
            current_table.overwrite(stale_partitions, active_df, history_marker, marker)

    def _tails(
        self,
        all_partitions: set[Partition],
        open_partitions: set[Partition],
        earliest_per_key: DataFrame,
        ranges: KeyRanges,
    ) -> tuple[DataFrame, set[Partition]]:
        """Return the stored versions that a batch can affect, and the partitions scanned to find them.

        Closed versions are joined only to keys with late-arriving rows, which are a small fraction of the batch's keys.
        """
        open_df = get_affected_versions(
            self.table.read(open_partitions), earliest_per_key, self.spec
        )
        closed_partitions = all_partitions - _filter_open_partitions(all_partitions)
        if not (closed_partitions and open_partitions):
            return open_df, open_partitions
        open_df = materialize_if_large(open_df)
        late_df = open_df.where(
            "version > 1 AND (_since IS NULL OR _since <= effective_from)"
        )
        if not (
            candidate_partitions := self._reached_by_late_rows(
                closed_partitions, late_df, ranges
            )
        ):
            return open_df, open_partitions
        late_keys = materialize_if_large(
            late_df.select(*quote_identifiers(earliest_per_key.columns))
        )
        return (
            open_df.unionByName(
                get_affected_versions(
                    self.table.read(candidate_partitions), late_keys, self.spec
                )
            ),
            open_partitions | candidate_partitions,
        )

    @staticmethod
    def _reached_by_late_rows(
        closed_partitions: set[Partition], late_df: DataFrame, ranges: KeyRanges
    ) -> set[Partition]:
        """Return the closed partitions that may hold versions ending at or after a late row for the same key."""
        month_bounds = expr(f"min(coalesce({_year_month_expr('_since')}, 0))"), expr(
            f"max({_year_month_expr('effective_from')})"
        )
        bounds_per_range = (
            late_df.groupBy(expr(f"{ranges.number} AS _range"))
            .agg(*month_bounds)
            .collect()
        )
        periods_by_range = {
            index: range(first, last + 1) for index, first, last in bounds_per_range
        }
        return {
            part
            for part in closed_partitions
            if any(
                part.period in periods_by_range.get(index, ())
                for index in ranges.numbers_in(part)
            )
        }

    @staticmethod
    def _among(
        partitions: set[Partition], period_range_df: DataFrame, ranges: KeyRanges
    ) -> set[Partition]:
        """Return the partitions that match a (period, range index) pair in ``period_range_df``."""
        pairs = set(map(tuple, period_range_df.distinct().collect()))
        return {
            part
            for part in partitions
            if any((part.period, index) in pairs for index in ranges.numbers_in(part))
        }
