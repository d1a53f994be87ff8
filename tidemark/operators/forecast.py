"""Forecast hourly ingestion volume to detect loaders that silently deliver too few rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, lit, row_number

from tidemark.functions.times import MICROS_PER_HOUR, instant, micros_between
from tidemark.scratch import materialize

_HOURS_PER_WEEK = 7 * 24
# Fraction of weeks trimmed from each tail, to exclude outages and the catch-up spikes that follow them.
_TRIM_FRACTION = 0.15
# Number of weeks at the end of the training period used to estimate volume growth.
_RECENT_WEEKS = 5
# Alert when an hour is expected to have at least this many rows but receives less than this fraction of the forecast.
_ALERT_FROM_ROWS, _ALERT_BELOW_SHARE = 5, 0.25


def _count_hourly_rows(
    landing_df: DataFrame, start: datetime, num_hours: int
) -> DataFrame:
    """Count ``actual_rows`` for each ``hour_no`` since ``start``, filling empty hours with 0."""
    end = start + timedelta(hours=num_hours)
    counts_df = (
        landing_df.where(
            f"ingested_at >= {instant(start)} AND ingested_at < {instant(end)}"
        )
        .groupBy(
            expr(
                f"{micros_between(instant(start), 'ingested_at')} div {MICROS_PER_HOUR} AS hour_no"
            )
        )
        .agg(expr("count(*) AS actual_rows"))
    )
    return (
        landing_df.sparkSession.range(num_hours)
        .toDF("hour_no")
        .join(counts_df, "hour_no", "left")
        .fillna(0, ["actual_rows"])
    )


def _estimate_growth_factor(hourly_df: DataFrame, training_hours: int) -> float:
    """Return the median volume of recent weeks divided by that of all full training weeks; 1 if undefined or zero."""
    weekly_df = (
        hourly_df.where(
            f"hour_no >= {training_hours % _HOURS_PER_WEEK} AND hour_no < {training_hours}"
        )
        .groupBy(
            expr(f"({training_hours - 1} - hour_no) div {_HOURS_PER_WEEK} AS weeks_ago")
        )
        .agg(expr("sum(actual_rows) AS volume"))
    )
    recent_median = f"median(volume) FILTER (WHERE weeks_ago < {_RECENT_WEEKS})"
    return (
        weekly_df.selectExpr(f"try_divide({recent_median}, median(volume))").first()[0]
        or 1.0
    )


def hourly_volume_alerts(
    landing_df: DataFrame,
    training_start: datetime,
    check_start: datetime,
    check_days: int,
) -> DataFrame:
    """Return the actual and expected row counts and a ``too_low`` flag for each hour of the check period.

    The forecast is the trimmed mean for the same weekday and hour between ``training_start`` and ``check_start``,
    scaled by recent growth. Both timestamps must be on the hour. The first aggregation leaves one row per hour.
    """
    training_hours = (check_start - training_start) // timedelta(hours=1)
    hourly_df = materialize(
        _count_hourly_rows(landing_df, training_start, training_hours + 24 * check_days)
    )

    hour_of_week_window = Window.partitionBy(col("hour_no") % _HOURS_PER_WEEK)
    is_training = col("hour_no") < training_hours
    rank = row_number().over(
        hour_of_week_window.orderBy(is_training.desc(), "actual_rows")
    )
    ranked_df = hourly_df.withColumns(
        {"rank": rank, "weeks": count_if(is_training).over(hour_of_week_window)}
    )
    trim_count = f"floor(weeks * {_TRIM_FRACTION})"
    trimmed_mean = avg(
        expr(
            f"IF(rank > {trim_count} AND rank <= weeks - {trim_count}, actual_rows, NULL)"
        )
    ).over(hour_of_week_window)
    return (
        ranked_df.withColumn(
            "expected_rows",
            coalesce(trimmed_mean, lit(0.0))
            * _estimate_growth_factor(hourly_df, training_hours),
        )
        .where(~is_training)
        .selectExpr(
            f"timestampadd(HOUR, hour_no, {instant(training_start)}) AS hour_start",
            "actual_rows",
            "expected_rows",
            f"expected_rows >= {_ALERT_FROM_ROWS} AND actual_rows < {_ALERT_BELOW_SHARE}D * expected_rows AS too_low",
        )
    )
