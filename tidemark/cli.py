"""The ``tidemark`` command: the jobs of a replica that a settings file describes, and the sales schema's reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.report import RunReport
from tidemark.plans.validation import SuiteReport
from tidemark.replica import Replica
from tidemark.runtime import build_session
from tidemark.sales.jobs import JOBS

_MAX_DISPLAY_ROWS = 100


def _spark_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Replicate tables and keep their history."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(name: str, summary: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        added.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        added.add_argument(
            "--conf",
            action="append",
            type=_spark_setting,
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        return added

    def job(method: Callable) -> argparse.ArgumentParser:
        added = command(method.__name__.replace("_", "-"), method.__doc__)
        added.add_argument("settings", type=Path, help="the replica's TOML file")
        added.add_argument(
            "--tables",
            help="comma-separated tables to work on, instead of the configured ones",
        )
        added.set_defaults(method=method)
        return added

    job(Replica.inventory)
    job(Replica.create_tables)
    job(Replica.migrate)
    job(Replica.replicate)
    job(Replica.watch).add_argument(
        "--every", help="the time between polls (default: the target lag)"
    )
    feed = job(Replica.ingest_feed)
    feed.add_argument("folder", help="where the feed's Parquet files appear")
    feed.add_argument(
        "--keep-running", action="store_true", help="do not end when caught up"
    )
    feed.add_argument(
        "--every",
        help="keep running with this trigger interval, instead of the target lag",
    )
    feed.add_argument(
        "--max-files",
        type=int,
        help="limit a batch to so many files, instead of by its bytes",
    )
    job(Replica.retry_quarantine)
    job(Replica.backfill).add_argument(
        "--steps", type=int, help="the number of appends per table (default: 20)"
    )
    job(Replica.resync)
    job(Replica.refresh).add_argument(
        "--full", action="store_true", help="build the tables anew"
    )
    job(Replica.close_deleted)
    rollback = job(Replica.rollback)
    rollback.add_argument("table", help="the table's name in the source")
    rollback.add_argument(
        "start",
        type=datetime.fromisoformat,
        help="the first time of landing to withdraw, in UTC",
    )
    rollback.add_argument(
        "end", type=datetime.fromisoformat, help="the time from which loads stay"
    )
    job(Replica.recover_watermarks)
    job(Replica.compact)
    job(Replica.validate)
    job(Replica.publish)
    job(Replica.sql).add_argument("statement")
    job(Replica.superseded)

    sales = command(
        "sales", "Run a job or report of the sales schema over a folder of its tables."
    )
    sales.formatter_class = argparse.RawDescriptionHelpFormatter
    sales.epilog = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in JOBS.items()
    )
    sales.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs below"
    )
    sales.add_argument(
        "data_dir", help="the folder that holds the schema's Parquet tables"
    )
    return parser


def _handle_result(
    result: DataFrame | RunReport | SuiteReport | StreamingQuery | list[str],
    output: str | None,
) -> int:
    """Show, store or wait for a job's result, and return the exit status: 1 if a table or check has failed."""
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    if isinstance(result, list):
        print(*result, sep="\n")
        return 0
    rows, failed = (
        (result, 0)
        if isinstance(result, DataFrame)
        else (result.to_frame(), result.failed)
    )
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 1 if failed else 0


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.pop("conf", [])))
    output = options.pop("output", None)
    if "method" not in options:
        return _handle_result(JOBS[options["name"]](spark, options["data_dir"]), output)

    replica = Replica.from_toml(
        spark, options.pop("settings").read_text(encoding="utf-8")
    )
    if tables := options.pop("tables", None):
        replica = replica.only(tables)
    method = options.pop("method")
    return _handle_result(method(replica, **options), output)
