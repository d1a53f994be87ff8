"""Row hashing for change detection: determines whether two landed rows are the same version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StringType, StructField, TimestampType

from tidemark.functions.names import quote_identifier
from tidemark.functions.text import encode

DELIMITER = "|"


def _get_string_columns(fields: Sequence[StructField]) -> list[str]:
    return [
        quote_identifier(field.name)
        for field in fields
        if isinstance(field.dataType, StringType)
    ]


def _cast_to_string(field: StructField) -> str:
    """Cast a column to string. Timestamps use UTC, so the result is independent of the session time zone."""
    name = quote_identifier(field.name)
    return (
        encode(name, field.dataType)
        if isinstance(field.dataType, TimestampType)
        else f"CAST({name} AS STRING)"
    )


def row_hash(fields: Sequence[StructField], exact: bool = False) -> str:
    """Return the MD5 of the landed column values joined by the delimiter, treating null as an empty string.

    With ``exact``, the hash also includes ``row_shape``, so only identical rows share a hash.
    """
    parts = [f"coalesce({_cast_to_string(field)}, '')" for field in fields]
    if exact:
        parts.append(f"CAST({row_shape(fields)} AS STRING)")
    return f"md5(concat_ws('{DELIMITER}', {', '.join(parts)}))"


def may_collide(fields: Sequence[StructField]) -> str:
    """Return a predicate that is true if the row's hash could collide with that of a different row."""
    checks = [
        f"{col} IS NULL OR {col} = '' OR contains({col}, '{DELIMITER}')"
        for col in _get_string_columns(fields)
    ]
    return " OR ".join(checks) or "false"


def row_shape(fields: Sequence[StructField]) -> str:
    """Return the string columns' byte lengths (-1 for null), or null in the common case that the hash cannot collide.

    Rows with the same hash can differ only in null versus empty string, or in which column contains a delimiter. In
    both cases the first differing value is a prefix of its counterpart. The lengths therefore distinguish such rows
    and sort them exactly as the raw strings would, so typed history can break ties without storing those strings.
    """
    lengths = ", ".join(
        f"coalesce(octet_length({col}), -1)" for col in _get_string_columns(fields)
    )
    return f"IF({may_collide(fields)}, CAST(array({lengths}) AS ARRAY<INT>), NULL)"
