"""Copy a table in key-range pages that can be read or refetched independently.

Page boundaries are computed from exact row counts per key, so pages are balanced regardless of key distribution. The
boundaries are never collected to the driver. Strings use binary ordering, and nulls sort first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from tidemark.functions.names import quote_identifiers, listed
from tidemark.operators.extract import PAGE_ROWS
from tidemark.operators.skew import salted_join
from tidemark.operators.timeline import Timeline, lead_value, position, running_sum
from tidemark.scratch import materialize, scratch_scope
from tidemark.sinks.layout import cluster_for_write
from tidemark.sinks.table import PERIOD, ProgressMarker, Partition, StoredTable

# Pages share partition folders: one folder per page would mean a hundred million folders for a trillion rows.
_PAGES_PER_FOLDER = 1_000
_RANGES_FOLDER = "ranges"


def _key_at_least(keys: Sequence[str], bound: Row) -> Column:
    """Build a ``key >= bound`` predicate from simple comparisons that allow pushdown. It never evaluates to null."""
    condition = lit(True)
    for name, value in reversed(list(zip(quote_identifiers(keys), bound, strict=True))):
        is_greater = col(name).isNotNull() & (
            lit(True) if value is None else col(name) > value
        )
        condition = is_greater | (col(name).eqNullSafe(value) & condition)
    return condition


@dataclass(frozen=True)
class PagedCopy:
    """A paginated table copy: ``rows`` holds the data with a zero-based ``page_no``, ``ranges`` each page's key range.

    A page covers ``[from_key, until_key)``. The first page has no lower bound and the last has no upper bound, so every
    possible key maps to exactly one page. Excluding its last key, a page has fewer than ``page_rows`` rows.
    """

    rows: StoredTable
    ranges: StoredTable
    keys: Sequence[str]
    page_rows: int = PAGE_ROWS

    def extract(self, source_df: DataFrame) -> None:
        """Split the source into pages, then write the key ranges followed by the full rows."""
        with scratch_scope(source_df.sparkSession):
            key_counts = materialize(
                source_df.groupBy(*quote_identifiers(self.keys)).agg(
                    expr("count(*) AS _rows")
                )
            )
            cumulative_counts = (
                Timeline.of(key_counts, [], self.keys)
                .measure(_through=running_sum("_rows"))
                .rows
            )
            slot_expr = f"(_through - _rows) div {self.page_rows} AS _slot"
            slots = materialize(
                cumulative_counts.selectExpr(*quote_identifiers(self.keys), slot_expr)
            )
            # A hot key can span several slots, so only slots in which a key starts get a page number.
            starts = materialize(
                slots.groupBy("_slot").agg(
                    expr(f"min(struct({listed(self.keys)})) AS first_key")
                )
            )
            numbered = Timeline.of(starts, [], ["_slot"]).measure(
                place=position(), until_key=lead_value("first_key")
            )
            range_exprs = (
                "place - 1 AS page_no",
                "IF(place > 1, first_key, NULL) AS from_key",
                "until_key",
            )
            pages = materialize(numbered.rows.selectExpr("_slot", *range_exprs))
            self.ranges.replace(pages.drop("_slot"))
            page_lookup = salted_join(
                slots, pages.select("_slot", "page_no"), ["_slot"]
            ).drop("_slot")
            paged_df = salted_join(source_df, page_lookup, self.keys, null_safe=True)
            self.rows.replace(
                self._placed(paged_df),
                ProgressMarker(_RANGES_FOLDER, self.ranges.revision),
            )

    def read_page(self, page_no: int) -> DataFrame:
        """Read a single page. Only its partition is scanned, and sorted files let the scan skip the other pages."""
        return self.rows.read({Partition(page_no // _PAGES_PER_FOLDER)}).where(
            col("page_no") == page_no
        )

    def refetch(self, source_df: DataFrame, page_no: int) -> None:
        """Overwrite one page with the source rows in its key range."""
        if not self.rows.covers(ProgressMarker(_RANGES_FOLDER, self.ranges.revision)):
            raise ValueError(
                "the last extract was stopped before it stored its rows; run it again"
            )
        page_range = self.ranges.read().where(col("page_no") == page_no).first()
        if page_range is None:
            raise ValueError(f"there is no page {page_no}")
        if page_range.from_key is not None:
            source_df = source_df.where(_key_at_least(self.keys, page_range.from_key))
        if page_range.until_key is not None:
            source_df = source_df.where(~_key_at_least(self.keys, page_range.until_key))
        partitions = {Partition(page_no // _PAGES_PER_FOLDER)}
        other_pages_df = self.rows.read(partitions).where(col("page_no") != page_no)
        refetched_df = source_df.withColumn("page_no", lit(page_no).cast("long"))
        self.rows.overwrite(
            partitions, self._placed(other_pages_df.unionByName(refetched_df))
        )

    @staticmethod
    def _placed(paged_df: DataFrame) -> DataFrame:
        return cluster_for_write(
            paged_df.withColumn(PERIOD, expr(f"page_no div {_PAGES_PER_FOLDER}")),
            ["page_no"],
        )
