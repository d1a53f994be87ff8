"""Tests for validating strings and decoding them to SQL types. The invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DataType, StructType

from tests.support import collect_sorted_rows
from tidemark.functions.text import decode, is_convertible
from tidemark.functions.times import (
    MICROS_PER_MILLISECOND,
    format_timestamp,
    epoch_millis,
    floor_time,
)
from tidemark.operators.schema import conform_to_schema
from tidemark.runtime import create_local_df

DECODING_CASES = {
    "TIMESTAMP_NTZ": {
        "1735689600123": datetime(2025, 1, 1, 0, 0, 0, 123_000),
        " -1 ": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "2025": datetime(1970, 1, 1, 0, 0, 2, 25_000),
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.000001 ": datetime(2025, 3, 9, 2, 30, 0, 1),
        "17356896001234": None,
        "+1": None,
        "2025-02-29": None,
        "2025-3-9": None,
        "2025-03-09 24:00:00": None,
        "2025-03-09 23:59:60": None,
        "2025-03-09 02:30": None,
        "2025-03-09 02:30:00Z": None,
        "2025-03-09 02:30:00.1234567": None,
        "1\n": None,
        "١٢": None,
    },
    "DECIMAL(5, 2)": {
        "+001.5": Decimal("1.50"),
        "-0.005": Decimal("-0.01"),
        " 999.994 ": Decimal("999.99"),
        "999.995": None,
        "1000": None,
        "1e2": None,
        ".5": None,
        "5.": None,
        "1,5": None,
    },
    "DECIMAL(2, 2)": {
        "0": Decimal("0.00"),
        "-0.99": Decimal("-0.99"),
        "0.995": None,
        "1": None,
    },
    "DECIMAL(3, 0)": {"999.4": Decimal(999), "-999": Decimal(-999), "999.5": None},
    "BOOLEAN": {
        "TRUE": True,
        " y ": True,
        "1": True,
        "No": False,
        "f": False,
        "2": None,
        "on": None,
    },
    "SMALLINT": {"-32768": -32768, "+07": 7, "32768": None, "7.0": None},
    "BIGINT": {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    "DOUBLE": {"-1.5E3": -1500.0, "01": None, "+1": None, "NaN": None, "1d": None},
    "DATE": {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025": None,
        "2025-01-01 00:00:00": None,
    },
}


@pytest.mark.parametrize("sql_type", DECODING_CASES)
def test_decode_is_strict_and_consistent_with_is_convertible(spark_at_scale, sql_type):
    target_type = DataType.fromDDL(sql_type)
    expected = DECODING_CASES[sql_type] | {"": None, " ": None}
    column_spec = f"""named_struct('kind', '{target_type.typeName()}', 'max_length', 0,
        'precision', {getattr(target_type, "precision", 0)}, 'scale', {getattr(target_type, "scale", 0)})"""
    df = create_local_df(spark_at_scale, [(text,) for text in expected], "text STRING")
    decoded_rows = collect_sorted_rows(
        df, "text", decode("text", target_type), is_convertible("text", column_spec)
    )
    assert {text: value for text, value, _ in decoded_rows} == expected
    assert [
        text
        for text, value, is_valid in decoded_rows
        if is_valid != (value is not None)
    ] == []


def test_decode_timestamp_requires_and_applies_utc_offset(spark_at_scale):
    df = create_local_df(
        spark_at_scale,
        [("1970-01-01 02:00:01+02:00",), ("1970-01-01 02:00:01",)],
        "text STRING",
    )
    assert collect_sorted_rows(
        df, f"unix_seconds({decode('text', DataType.fromDDL('TIMESTAMP'))})"
    ) == [(None,), (1,)]


def test_typed_values_round_trip_through_strings(spark_at_scale):
    row = (
        Decimal("-0.50"),
        datetime(2025, 3, 9, 2, 30, 0, 7_000),
        True,
        date(2025, 1, 2),
    )
    typed_df = create_local_df(
        spark_at_scale, [row], "a DECIMAL(15, 2), b TIMESTAMP_NTZ, c BOOLEAN, d DATE"
    )
    typed_df = typed_df.selectExpr("*", "timestamp_seconds(5) AS e")
    string_df = conform_to_schema(
        typed_df, StructType.fromDDL("a STRING, b STRING, c STRING, d STRING, e STRING")
    )
    assert collect_sorted_rows(string_df) == [
        ("-0.50", "1741487400007", "true", "2025-01-02", "1970-01-01 00:00:05+00:00")
    ]
    assert collect_sorted_rows(
        conform_to_schema(string_df, typed_df.schema)
    ) == collect_sorted_rows(typed_df)


def test_pre_epoch_timestamps_round_down(spark_at_scale):
    df = create_local_df(
        spark_at_scale,
        [(datetime(1969, 12, 31, 23, 59, 59, 998_500),)],
        "t TIMESTAMP_NTZ",
    )
    assert collect_sorted_rows(
        df, epoch_millis("t"), format_timestamp(floor_time("t", MICROS_PER_MILLISECOND))
    ) == [(-2, "1969-12-31 23:59:59.998000")]
