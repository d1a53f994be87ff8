"""Ingestion time versus change time analysis: lag, outages, late-arriving data and its impact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead

from tidemark.functions.names import quote_identifiers, listed, quote_identifier
from tidemark.functions.times import (
    EPOCH,
    floor_time,
    instant,
    micros_between,
    seconds_between,
)
from tidemark.model import TableSpec
from tidemark.operators.history import CHAIN_ORDER
from tidemark.operators.schema import cast_columns
from tidemark.operators.skew import salted_join
from tidemark.operators.timeline import (
    Timeline,
    lead_value,
    position,
    running_max,
    running_min,
)
from tidemark.operators.versions import (
    USABLE_ROW_CONDITION,
    change_time_expr,
    identify_rows,
    deduplicate_rows,
    get_usable_rows,
)
from tidemark.scratch import materialize, materialize_if_large

_MICROSECOND = timedelta(microseconds=1)


def deliveries(landing_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the key columns, ``changed_at`` (null if unparseable) and ``ingested_at`` of each landing row."""
    return landing_df.selectExpr(
        *quote_identifiers(spec.keys),
        f"{change_time_expr(landing_df, spec)} AS changed_at",
        "ingested_at",
    )


def filter_watermark_candidates(landing_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows eligible to advance the watermark.

    Rows dated after their ingestion are excluded: a future watermark would skip every change up to that time.
    """
    return deliveries(landing_df, spec).where("changed_at <= ingested_at")


def get_first_arrivals(landing_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the first ingestion time (``arrived_at``) per key and ``changed_at``, ignoring null timestamps."""
    return (
        deliveries(landing_df, spec)
        .where("changed_at IS NOT NULL AND ingested_at IS NOT NULL")
        .groupBy(*quote_identifiers(spec.keys), "changed_at")
        .agg(expr("min(ingested_at) AS arrived_at"))
    )


def compute_daily_lag(
    landing_df: DataFrame, spec: TableSpec, target_lag: timedelta
) -> DataFrame:
    """Summarize the lag from change to first ingestion per ingestion date, counting breaches of ``target_lag``."""
    lag_expr = seconds_between("changed_at", "arrived_at")
    return (
        get_first_arrivals(landing_df, spec)
        .selectExpr("CAST(arrived_at AS DATE) AS landed_on", f"{lag_expr} AS lag")
        .groupBy("landed_on")
        .agg(
            expr("count(*) AS changes"),
            expr(f"count_if(lag > {target_lag.total_seconds()}) AS over_target"),
            expr("count_if(lag < 0) AS negative_lags"),
            expr("CAST(sum(lag) AS DOUBLE) / count(*) AS mean_lag_seconds"),
            expr("CAST(max(lag) AS DOUBLE) AS max_lag_seconds"),
        )
    )


def compute_overlap_coverage(
    landing_df: DataFrame, spec: TableSpec, overlaps: Sequence[timedelta]
) -> DataFrame:
    """Count the past changes that an incremental load would have ``missed`` with each overlap (lookback window).

    A change is ``behind_watermark`` if, when it first arrived, earlier loads had already ingested a change with the
    same or a later timestamp. Changes dated after their own arrival do not advance the watermark.
    """
    changes_df = materialize_if_large(
        get_first_arrivals(landing_df, spec).select("changed_at", "arrived_at")
    )
    loads_df = changes_df.groupBy("arrived_at").agg(
        expr("max(IF(changed_at <= arrived_at, changed_at, NULL)) AS newest")
    )
    timeline = Timeline.of(materialize(loads_df), [], ["arrived_at"])
    load_watermarks_df = timeline.measure(
        watermark=running_max("newest"), next_load=lead_value("arrived_at")
    ).rows
    prior_watermarks_df = materialize_if_large(
        load_watermarks_df.selectExpr("next_load AS arrived_at", "watermark")
    )
    overlap_structs = ", ".join(
        f"struct({overlap // timedelta(minutes=1)}L, count_if(behind >= {overlap // _MICROSECOND}))"
        for overlap in overlaps
    )
    return (
        salted_join(changes_df, prior_watermarks_df, ["arrived_at"], "left")
        .selectExpr(f"{micros_between('changed_at', 'watermark')} AS behind")
        .selectExpr(
            "count(*) AS changes",
            "count_if(behind >= 0) AS behind_watermark",
            f"array({overlap_structs}) AS each",
        )
        .selectExpr(
            "inline(each) AS (overlap_minutes, missed)", "changes", "behind_watermark"
        )
    )


def find_ingestion_stalls(
    deliveries_df: DataFrame, longer_than: timedelta, grace: timedelta
) -> DataFrame:
    """Find ingestion gaps exceeding ``longer_than`` that delayed changes by more than ``grace``.

    ``deliveries_df`` has ``table_name``, ``row_key``, ``changed_at`` and ``ingested_at``. A stall cannot fit inside a
    time bucket of length ``longer_than``, so only the first and last ingestion of each bucket are compared. The
    window therefore processes one row per table and bucket, regardless of data volume.
    """
    buckets_df = (
        deliveries_df.where("ingested_at IS NOT NULL")
        .groupBy(
            "table_name", expr(floor_time("ingested_at", longer_than // _MICROSECOND))
        )
        .agg(
            expr("min(ingested_at) AS first_landing"),
            expr("max(ingested_at) AS paused_at"),
        )
    )
    resumed_at = lead("first_landing").over(
        Window.partitionBy("table_name").orderBy("first_landing")
    )
    stalls_df = buckets_df.select(
        "table_name", "paused_at", resumed_at.alias("resumed_at")
    ).where(
        f"{micros_between('paused_at', 'resumed_at')} > {longer_than // _MICROSECOND}"
    )
    days_expr = "explode(sequence(unix_date(CAST(paused_at AS DATE)), unix_date(CAST(resumed_at AS DATE)))) AS day"
    changes_df = deliveries_df.selectExpr(
        "table_name",
        "row_key",
        "changed_at",
        "unix_date(CAST(changed_at AS DATE)) AS day",
    )
    return (
        salted_join(
            changes_df,
            materialize_if_large(stalls_df.selectExpr("*", days_expr)),
            ["table_name", "day"],
        )
        .where(
            f"changed_at > paused_at AND {micros_between('changed_at', 'resumed_at')} > {grace // _MICROSECOND}"
        )
        .groupBy("table_name", "paused_at", "resumed_at")
        .agg(
            expr("count(DISTINCT row_key, changed_at) AS waiting_changes"),
            expr("min(changed_at) AS oldest_waiting"),
        )
    )


def find_late_versions(landing_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find out-of-order versions, which first arrived after a later version of the same key.

    ``overtaken_at`` is the earliest arrival time of any later version.
    """
    key_columns = quote_identifiers(spec.keys)
    versions_df = (
        identify_rows(landing_df, spec, ["ingested_at"])
        .groupBy(*key_columns, "row_hash")
        .agg(
            expr(
                f"min(effective_from) FILTER (WHERE {USABLE_ROW_CONDITION}) AS effective_from"
            ),
            expr("min(ingested_at) AS arrived_at"),
        )
        .where("effective_from IS NOT NULL")
    )
    numbered_df = (
        Timeline.of(materialize(versions_df), spec.keys, CHAIN_ORDER)
        .measure(version=position())
        .rows
    )
    # Order by descending effective time, then descending arrival, so only later versions can lower the running minimum.
    reverse_order_df = numbered_df.where("arrived_at IS NOT NULL").selectExpr(
        *key_columns,
        "version",
        "effective_from",
        "arrived_at",
        f"{micros_between('effective_from', EPOCH)} AS _age",
        f"{micros_between('arrived_at', EPOCH)} AS _arrival_age",
    )
    timeline = Timeline.of(
        materialize(reverse_order_df), spec.keys, ["_age", "_arrival_age"]
    )
    min_arrival_df = timeline.measure(overtaken_at=running_min("arrived_at")).rows
    return min_arrival_df.where("overtaken_at < arrived_at").drop(*timeline.order)


def find_restatements(
    landing_df: DataFrame, spec: TableSpec, columns: Sequence[str], as_of: datetime
) -> DataFrame:
    """Find keys that a report run at ``as_of`` got wrong because the version valid then had not been ingested yet.

    ``known`` is the version the report saw and ``actual`` the correct one, as structs with ``effective_from`` and
    ``columns``. Rows with a null ingestion time are treated as already ingested.
    """
    effective_df = get_usable_rows(landing_df, spec, ["ingested_at"]).where(
        f"effective_from <= {instant(as_of)}"
    )
    had_landed_expr = (
        f"bool_or(coalesce(ingested_at <= {instant(as_of)}, true)) AS had_landed"
    )
    state_struct = f"struct({listed([*CHAIN_ORDER, *columns])})"
    return (
        cast_columns(
            deduplicate_rows(effective_df, spec.keys, columns, had_landed_expr),
            spec.columns,
        )
        .groupBy(*quote_identifiers(spec.keys))
        .agg(
            expr(f"max(IF(had_landed, {state_struct}, NULL)) AS known"),
            expr(f"max({state_struct}) AS actual"),
        )
        .where("known.row_hash IS DISTINCT FROM actual.row_hash")
    )


def find_early_references(
    child_df: DataFrame, child_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Find foreign key references between landing tables whose parent is missing (``orphan``) or late (``early``)."""
    child_column = quote_identifier(child_key)
    parent_column = quote_identifier(parent_key)
    referencing_df = child_df.where(f"{parent_column} IS NOT NULL")
    references_df = referencing_df.groupBy(child_column, parent_column).agg(
        expr("min(ingested_at) AS child_landed")
    )
    parent_keys_df = parent_df.groupBy(parent_column).agg(
        expr("min(ingested_at) AS parent_landed"), expr("true AS _known")
    )
    kind_expr = "CASE WHEN _known IS NULL THEN 'orphan' WHEN child_landed < parent_landed THEN 'early' END AS kind"
    return (
        salted_join(references_df, parent_keys_df, [parent_key], "left", like=child_df)
        .selectExpr(
            child_column, parent_column, kind_expr, "child_landed", "parent_landed"
        )
        .where("kind IS NOT NULL")
    )
