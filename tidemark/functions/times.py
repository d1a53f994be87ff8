"""Arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``unix_micros`` convert these values through the session time zone, which
shifts any that fall in a daylight-saving gap. The expressions here stay in UTC.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

# Durations in microseconds.
MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000 * MICROS_PER_MILLISECOND
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def instant(moment: datetime | None) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal for a naive UTC datetime, or a typed null for ``None``."""
    return (
        f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'"
        if moment
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def count_timestamps_before(timestamp: str, cutoffs: Iterable[datetime]) -> str:
    """Count the ``cutoffs`` strictly before ``timestamp``. A null ``timestamp`` returns 0."""
    return (
        " + ".join(f"IF({timestamp} > {instant(cutoff)}, 1, 0)" for cutoff in cutoffs)
        or "0"
    )


def floor_div(dividend: str, divisor: int | str) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({dividend}) div {divisor} - CAST(({dividend}) % {divisor} < 0 AS INT))"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"((({end}) - ({start})) div INTERVAL '0.000001' SECOND)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end`` as an exact decimal, so sums do not depend on row order."""
    return f"(CAST({micros_between(start, end)} AS DECIMAL(19, 0)) * 0.000001)"


def epoch_millis(timestamp: str) -> str:
    """Convert a timestamp to Unix epoch milliseconds, rounding down."""
    return floor_div(micros_between(EPOCH, timestamp), MICROS_PER_MILLISECOND)


def from_epoch_millis(millis: str) -> str:
    """Convert Unix epoch milliseconds to a timestamp."""
    return f"timestampadd(MILLISECOND, {millis}, {EPOCH})"


def floor_time(timestamp: str, unit_micros: int) -> str:
    """Round ``timestamp`` down to a multiple of ``unit_micros`` microseconds."""
    return f"timestampadd(MICROSECOND, -pmod({micros_between(EPOCH, timestamp)}, {unit_micros}), {timestamp})"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, always with six fractional digits."""
    text = f"CAST({timestamp} AS STRING)"
    return f"concat(substr({text}, 1, 19), '.', rpad(substr({text}, 21), 6, '0'))"
