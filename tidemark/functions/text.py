"""Conversions between typed values and the string encoding used in transit and in landing tables.

Spark's casts are lenient: they accept ``1e3`` as a decimal and ``2025`` as a date. Strings are therefore validated
against a strict pattern first. Surrounding spaces are ignored, and strings that do not match decode to null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.times import EPOCH, epoch_millis, from_epoch_millis

_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_EPOCH_MILLIS_PATTERN = r"-?\d{1,13}"
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# The accepted string format for each Spark type.
_TYPE_PATTERNS = {
    "byte": _INTEGER_PATTERN,
    "short": _INTEGER_PATTERN,
    "integer": _INTEGER_PATTERN,
    "long": _INTEGER_PATTERN,
    "float": JSON_NUMBER_PATTERN,
    "double": JSON_NUMBER_PATTERN,
    "decimal": rf"{_INTEGER_PATTERN}(?:\.\d+)?",
    "boolean": "(?i:true|t|yes|y|1|false|f|no|n|0)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?",
    "timestamp": rf"{_DATE_PATTERN}{_TIME_PATTERN}[+-]\d\d:\d\d",
}

_SIMPLE_TYPES = (
    LongType(),
    TimestampNTZType(),
    IntegerType(),
    BooleanType(),
    ShortType(),
    DateType(),
    DoubleType(),
    FloatType(),
    TimestampType(),
)


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^ *{pattern} *\z'"


def decode(text: str, target: DataType) -> str:
    """Parse ``text`` as the target type, returning null if it is malformed."""
    if isinstance(target, StringType):
        return text
    cast = f"try_cast(trim({text}) AS {target.simpleString()})"
    if target.typeName() not in _TYPE_PATTERNS:
        return cast
    cases = (
        f"WHEN {_matches_pattern(text, _TYPE_PATTERNS[target.typeName()])} THEN {cast}"
    )
    if isinstance(target, TimestampNTZType):
        from_millis = from_epoch_millis(f"try_cast({text} AS BIGINT)")
        cases = f"WHEN {_matches_pattern(text, _EPOCH_MILLIS_PATTERN)} THEN {from_millis} {cases}"
    return f"CASE {cases} END"


def encode(value: str, source: DataType) -> str:
    """Serialize a value for landing: ``timestamp_ntz`` as epoch milliseconds, ``timestamp`` in UTC, others by cast."""
    if isinstance(source, TimestampNTZType):
        return f"CAST({epoch_millis(value)} AS STRING)"
    if isinstance(source, TimestampType):
        return f"concat(CAST({convert(value, source, TimestampNTZType())} AS STRING), '+00:00')"
    return f"CAST({value} AS STRING)"


def encode_lossless(value: str, source: DataType) -> str:
    """Like ``encode``, but format ``timestamp_ntz`` as a datetime string to preserve microseconds."""
    return (
        f"CAST({value} AS STRING)"
        if isinstance(source, TimestampNTZType)
        else encode(value, source)
    )


def convert(value: str, source: DataType, target: DataType) -> str:
    """Cast ``value`` to the target type, decoding or encoding strings. Integer timestamps are epoch milliseconds."""
    if source == target:
        return value
    if isinstance(source, StringType):
        return decode(value, target)
    if isinstance(target, StringType):
        return encode(value, source)
    if isinstance(target, TimestampNTZType) and isinstance(source, IntegralType):
        return decode(f"CAST({value} AS STRING)", target)
    if isinstance(target, TimestampNTZType) and isinstance(source, TimestampType):
        return f"timestampadd(MICROSECOND, unix_micros({value}), {EPOCH})"
    return f"CAST({value} AS {target.simpleString()})"


def _fits_decimal(text: str, precision: str, scale: str) -> str:
    """Check that the rounded value fits. Precision and scale vary by row, so compare digits instead of casting."""
    magnitude = f"trim(LEADING '+-0' FROM trim({text}))"
    int_digits = f"length(substring_index({magnitude}, '.', 1))"
    max_int_digits = f"({precision} - {scale})"
    min_overflow = (
        f"concat(repeat('9', {max_int_digits}), '.', repeat('9', {scale}), '5')"
    )
    in_range = f"{int_digits} < {max_int_digits} OR ({int_digits} = {max_int_digits} AND {magnitude} < {min_overflow})"
    return f"{_matches_pattern(text, _TYPE_PATTERNS['decimal'])} AND (octet_length({text}) < {max_int_digits} OR {in_range})"


def is_convertible(text: str, column_spec: str) -> str:
    """Check that non-null ``text`` can be converted to a column type given by per-row metadata.

    ``column_spec`` is a struct of ``kind`` (a Spark type name), ``max_length``, ``precision`` and ``scale``, so a
    single expression can validate records from any number of tables.
    """
    checks = {
        data_type: f"{decode(text, data_type)} IS NOT NULL"
        for data_type in _SIMPLE_TYPES
    }
    checks[TimestampNTZType()] = (
        f"{_matches_pattern(text, _EPOCH_MILLIS_PATTERN)} OR {checks[TimestampNTZType()]}"
    )
    simple_cases = " ".join(
        f"WHEN '{data_type.typeName()}' THEN {check}"
        for data_type, check in checks.items()
    )
    return f"""CASE {column_spec}.kind
        WHEN 'string' THEN {column_spec}.max_length IS NULL OR char_length({text}) <= {column_spec}.max_length
        WHEN 'decimal' THEN {_fits_decimal(text, f"{column_spec}.precision", f"{column_spec}.scale")}
        {simple_cases} END"""
