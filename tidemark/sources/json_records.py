"""Read and write JSON Lines files, the format used to transfer extracts between systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tidemark.model import build_schema
from tidemark.operators.schema import conform_to_schema, with_derived_columns

# A feed multiplexes many tables: each record is the ``payload`` of an envelope that holds its source and fetch time.
FEED_SCHEMA = build_schema(
    record_id=LongType(),
    source_schema=StringType(),
    source_table=StringType(),
    fetched_at=TimestampNTZType(),
    payload=StringType(),
)


def record_schema(schema: StructType) -> StructType:
    """Return the JSON record schema. Integers and floats keep their types; the rest become strings to stay lossless."""
    native_types = IntegralType | FloatType | DoubleType
    return build_schema(
        **{
            f.name: f.dataType if isinstance(f.dataType, native_types) else StringType()
            for f in schema
        }
    )


def write_records(df: DataFrame, folder: str) -> None:
    """Write rows that have load metadata columns to a new folder as JSON Lines.

    Source timestamps are written as epoch milliseconds, and ``ingested_at`` as a formatted timestamp string.
    """
    records_df = conform_to_schema(
        with_derived_columns(df, ingested_at="CAST(ingested_at AS STRING)"),
        record_schema(df.schema),
    )
    records_df.write.json(folder, ignoreNullFields=False)


def read_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read JSON records that were written from rows with ``schema``. A malformed line fails the read."""
    return spark.read.json(folder, record_schema(schema), mode="FAILFAST")
