"""Staging helpers for operators that make multiple passes over a corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tidemark.llm.batches import sanitize_text
from tidemark.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 16 * 1024 * 1024).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``frame`` into a table under ``spark.checkpoint.dir``, and free the shuffle files that led to it.

    Row groups are small, so that the costly steps that read the table can be split into many tasks.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "stage"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return _write_and_reload(build(), path)


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key``, independent of partitioning. Keys must be unique.

    A prefilter keeps only about ``2 * max_rows`` rows, so the sort task stays small regardless of table size.
    """
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.where(normalized_hash * df.count() <= 2 * max_rows)
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one (``doc_id``, ``text``) row per id, for operators that compare documents.

    Rows with null ids are dropped. For duplicate ids, the lexicographically greatest text is kept. Ids are checked
    for duplicates first, to avoid shuffling the texts when there are none.
    """
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).where("doc_id IS NOT NULL")
    if texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))
