"""Run a job across many tables with per-table failure isolation and status reporting."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.runtime import describe_error, run_in_parallel, create_local_df
from tidemark.scratch import scratch_scope

logger = logging.getLogger(__name__)

SKIPPED = "skipped"
FAILED = "failed"
REFUSED = "refused"

_STATUS_SCHEMA = """table_name STRING, status STRING, rows_loaded BIGINT, previous_watermark TIMESTAMP_NTZ,
    source_max TIMESTAMP_NTZ, watermark TIMESTAMP_NTZ, refresh_seconds DOUBLE, message STRING"""


@dataclass(frozen=True)
class TableStatus:
    """The outcome of a run for one table.

    Attributes:
        previous_watermark: the stored watermark before the run.
        source_max: the latest change time observed in the source during the run.
        watermark: the stored watermark after the run.
        refresh_seconds: the time taken to refresh the history and current tables after landing.
        message: why the table was skipped or failed.
    """

    table_name: str
    status: str
    rows_loaded: int = 0
    previous_watermark: datetime | None = None
    source_max: datetime | None = None
    watermark: datetime | None = None
    refresh_seconds: float | None = None
    message: str | None = None


@dataclass(frozen=True)
class RunReport:
    """The status of every table in a run."""

    spark: SparkSession
    tables: list[TableStatus]

    @property
    def counts(self) -> Counter[str]:
        """The number of tables per status."""
        return Counter(table.status for table in self.tables)

    @property
    def failed(self) -> int:
        """The number of tables that failed or were refused."""
        return self.counts[FAILED] + self.counts[REFUSED]

    def to_frame(self) -> DataFrame:
        """Return the report as a DataFrame with one row per table."""
        return create_local_df(self.spark, map(astuple, self.tables), _STATUS_SCHEMA)

    def raise_on_failure(self) -> RunReport:
        """Raise ``RuntimeError`` if any table failed, for callers that cannot accept a partial run."""
        if errors := [
            f"{table.table_name}: {table.message}"
            for table in self.tables
            if table.status == FAILED
        ]:
            raise RuntimeError("; ".join(errors))
        return self


def for_each_table(
    spark: SparkSession,
    job_name: str,
    table_names: Iterable[str],
    task: Callable[[str], TableStatus],
) -> RunReport:
    """Run ``task`` for each table in parallel, recording any exception as a failed status for that table."""

    def run_isolated(name: str) -> TableStatus:
        try:
            with scratch_scope(spark):
                return task(name)
        except Exception as error:
            logger.warning(
                "%s failed for table %s: %s", job_name, name, describe_error(error)
            )
            logger.debug("details for table %s", name, exc_info=True)
            return TableStatus(name, FAILED, message=describe_error(error))

    report = RunReport(spark, run_in_parallel(spark, run_isolated, table_names))
    logger.info(
        "%s: %s",
        job_name,
        ", ".join(f"{count} {status}" for status, count in report.counts.items()),
    )
    return report
