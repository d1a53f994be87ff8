"""Validate a replica with a suite of named checks, plus two checks that load data and verify the result.

Checks open their tables lazily through provider functions, so a missing table only fails the checks that read it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cache, partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_SOURCE_SYSTEM, SCD2, ReplicationConfig
from tidemark.model import DEFAULT_WATERMARK, TableSpec
from tidemark.operators.audit import (
    CHAIN_RULES,
    find_broken_chains,
    find_current_table_violations,
)
from tidemark.operators.changes import classify_batch_outcomes
from tidemark.operators.enrich import ENRICHMENT_RULES, find_enrichment_violations
from tidemark.operators.reconcile import (
    filter_active_rows,
    find_column_mismatches,
    find_key_differences,
    presence,
)
from tidemark.operators.schema import cast_columns
from tidemark.plans.history_tables import HistoryTables
from tidemark.plans.replicate import TableLoad, discover_table_loads
from tidemark.runtime import (
    describe_error,
    run_in_parallel,
    create_local_df,
    combine_summaries,
    union_all,
)
from tidemark.scratch import materialize_if_large, scratch_scope
from tidemark.sinks.warehouse import Warehouse
from tidemark.sources.base import Source

logger = logging.getLogger(__name__)

TableProvider = Callable[[], DataFrame]
_SOURCE_READS_PER_TABLE = 3


@dataclass(frozen=True)
class CheckGroup:
    """A group of checks evaluated by a single Spark job.

    Attributes:
        names: the check names.
        counted: the label that describes the violation count in the report.
        violations: a function that returns a single row with one violation count per check.
    """

    names: Sequence[str]
    counted: str
    violations: TableProvider

    def of_table(self, table_name: str) -> CheckGroup:
        """Return a copy with the table name appended to each check name, so several tables can share a report."""
        return replace(self, names=[f"{name}_{table_name}" for name in self.names])


class CheckResult(NamedTuple):
    """The outcome of one check. A check that could not run counts as one violation."""

    check_name: str
    violations: int
    passed: bool
    detail: str


@dataclass(frozen=True)
class SuiteReport:
    """The outcomes of all checks in a suite."""

    spark: SparkSession
    results: list[CheckResult]

    @property
    def failed(self) -> int:
        """The number of checks that did not pass."""
        return sum(not result.passed for result in self.results)

    @property
    def summary(self) -> str:
        """A one-line summary of the passed, failed and total counts."""
        return f"{len(self.results) - self.failed} passed, {self.failed} failed, {len(self.results)} total"

    def to_frame(self) -> DataFrame:
        """Return the report as a DataFrame with one row per check."""
        schema = "check_name STRING, violations BIGINT, passed BOOLEAN, detail STRING"
        return create_local_df(self.spark, self.results, schema)


def memoize_table(provider: TableProvider) -> TableProvider:
    """Memoize a derived table shared by several checks. It is computed on first use and outlives the calling check."""
    context, lock = copy_context(), Lock()
    cached_provider = cache(
        lambda: context.run(lambda: materialize_if_large(provider()))
    )

    def get_table() -> DataFrame:
        with lock:
            return cached_provider()

    return get_table


def run_checks(spark: SparkSession, suite: Iterable[CheckGroup]) -> SuiteReport:
    """Run all checks in parallel. Only the violation counts are collected to the driver."""

    def run_group(group: CheckGroup) -> list[CheckResult]:
        try:
            with scratch_scope(spark):
                counts = group.violations().first()
        except Exception as error:
            return [
                CheckResult(name, 1, False, f"could not run: {describe_error(error)}")
                for name in group.names
            ]
        named_counts = zip(group.names, counts, strict=True)
        return [
            CheckResult(name, count, count == 0, f"{count} {group.counted}")
            for name, count in named_counts
        ]

    report = SuiteReport(
        spark,
        [
            result
            for results in run_in_parallel(spark, run_group, suite)
            for result in results
        ],
    )
    logger.info("validation: %s", report.summary)
    return report


def row_count_check(
    name: str, source: TableProvider, landing: TableProvider, is_mirror: bool = False
) -> CheckGroup:
    """Check that landing has at least as many rows as the source, or exactly as many for a mirror."""

    def count_violations() -> DataFrame:
        counts = combine_summaries(
            source().selectExpr("count(*) AS source"),
            landing().selectExpr("count(*) AS landed"),
        )
        return counts.selectExpr(
            "abs(source - landed)" if is_mirror else "greatest(source - landed, 0)"
        )

    return CheckGroup(
        [f"rows_{name}"],
        "rows of difference" if is_mirror else "rows fewer than the source",
        count_violations,
    )


def key_checks(
    source: TableProvider,
    current: TableProvider,
    keys: Sequence[str] | None = None,
    allowed: Sequence = (),
) -> CheckGroup:
    """Check that the current table has every active source key, and no extra keys except those in ``allowed``."""

    def count_violations() -> DataFrame:
        source_df = source()
        spec = TableSpec.infer(source_df.schema, keys)
        differences_df = find_key_differences(
            filter_active_rows(source_df, spec), current(), spec.keys, allowed
        )
        return differences_df.selectExpr(
            "count_if(status = 'missing')", "count_if(status = 'extra')"
        )

    return CheckGroup(["keys_missing", "keys_extra"], "keys", count_violations)


def value_check(
    source: TableProvider,
    current: TableProvider,
    keys: Sequence[str] | None = None,
    watermark_column: str | None = DEFAULT_WATERMARK,
    columns: Sequence[str] = (),
) -> CheckGroup:
    """Check that active source rows match the current table on ``columns`` (default: all but the watermark)."""

    def count_violations() -> DataFrame:
        source_df = source()
        spec = TableSpec.infer(source_df.schema, keys, watermark_column)
        compare_columns = columns or [
            name for name in spec.value_columns if name != spec.watermark
        ]
        return find_column_mismatches(
            filter_active_rows(source_df, spec), current(), spec.keys, compare_columns
        ).selectExpr("count(*)")

    return CheckGroup(["column_values"], "differing values", count_violations)


def chain_checks(
    history: TableProvider, keys: Sequence[str] | None = None
) -> CheckGroup:
    """Check that every key's version chain satisfies the four SCD2 integrity rules."""

    def count_violations() -> DataFrame:
        history_df = history()
        broken_df = find_broken_chains(
            history_df, history_df.columns[:1] if keys is None else keys
        )
        return broken_df.selectExpr(*[f"count_if(NOT {rule})" for rule in CHAIN_RULES])

    return CheckGroup(CHAIN_RULES, "keys that break the rule", count_violations)


def enrichment_checks(
    enriched: TableProvider, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> CheckGroup:
    """Check that every row of an enriched customer table satisfies the six enrichment rules."""

    def count_violations() -> DataFrame:
        violations_df = find_enrichment_violations(enriched(), source_system)
        return violations_df.selectExpr(
            *[f"count_if(rule_name = '{rule}')" for rule in ENRICHMENT_RULES]
        )

    return CheckGroup(ENRICHMENT_RULES, "rows that break the rule", count_violations)


def _table_checks(load: TableLoad) -> list[CheckGroup]:
    name, config = load.table.name, load.config
    keys = config.keys_of(name)
    tables = HistoryTables(load.warehouse, load.table.landing_name)

    def read_typed_source() -> DataFrame:
        return cast_columns(load.source.read(name), load.history_tables().spec.columns)

    count_check = row_count_check(
        name,
        partial(load.source.read, name),
        tables.landing.read,
        config.is_exact_mirror,
    )
    if config.mode != SCD2:
        return [count_check]
    content_checks = [chain_checks(tables.history.read, keys)]
    if keys is None or keys:
        content_checks.append(key_checks(read_typed_source, tables.current.read, keys))
        content_checks.append(
            value_check(
                read_typed_source, tables.current.read, keys, config.watermark_column
            )
        )
    if config.enriches(name):
        content_checks.append(
            enrichment_checks(tables.enriched.read, config.source_system)
        )
    return [count_check, *(group.of_table(name) for group in content_checks)]


def validate_schema(
    source: Source, warehouse: Warehouse, config: ReplicationConfig
) -> SuiteReport:
    """Validate every replicated table against its source: row counts, plus keys, values and chains in SCD2 mode.

    Enriched tables are also checked against the six enrichment rules.
    """
    loads_by_name = discover_table_loads(
        source, warehouse, config, reads_per_table=_SOURCE_READS_PER_TABLE
    )
    loads = [load for load in loads_by_name.values() if load.table.columns != ()]
    return run_checks(
        warehouse.spark, [group for load in loads for group in _table_checks(load)]
    )


def apply_and_verify(tables: HistoryTables, batch_df: DataFrame) -> DataFrame:
    """Load a batch of landed rows and return the outcome for each key in the batch.

    Raises ``RuntimeError`` if, after the load, a key does not have exactly one current version, or the current table
    contains a deleted key or is missing an active one.
    """
    keys = tables.spec.keys
    before_df = tables.history.read()
    tables.load(batch_df)
    after_df = tables.history.read()
    if violation_count := find_current_table_violations(
        after_df, tables.current.read(), keys, earlier=before_df
    ).count():
        raise RuntimeError(
            f"history and current table of {tables.name} disagree on {violation_count} keys"
        )
    return classify_batch_outcomes(batch_df, before_df, after_df, keys)


def verify_redelivery(tables: HistoryTables, redelivered_df: DataFrame) -> DataFrame:
    """Replay previously landed rows and return the stored tables' counts at the ``before`` and ``after`` stages.

    ``changed_rows`` counts the history and current rows present in only one stage, comparing all columns.
    """
    counts_before = tables.counts()
    snapshots_before = (tables.history.read(), tables.current.read())
    tables.load(redelivered_df)
    changed_df = union_all(
        presence(before_df, after_df, before_df.columns)
        .where("in_source != in_target")
        .select("in_source")
        for before_df, after_df in zip(
            snapshots_before,
            (tables.history.read(), tables.current.read()),
            strict=True,
        )
    )
    counts_after = combine_summaries(
        tables.counts(), changed_df.selectExpr("count(*) AS changed_rows")
    )
    return counts_before.selectExpr(
        "'before' AS stage", "*", "0L AS changed_rows"
    ).unionByName(counts_after.selectExpr("'after' AS stage", "*"))
