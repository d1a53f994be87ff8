"""Helpers for reading file streams and writing micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.scratch import scratch_scope
from tidemark.sinks.table import ProgressMarker

# RocksDB keeps state off the JVM heap, and changelog checkpointing writes only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path``. Set either ``max_files`` or ``max_bytes`` to limit the batch size.

    ``maxFileAge`` is raised because by default Spark skips files more than a week older than the newest one, such
    as a restored backup.
    """
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.options(
        **{name: limit for name, limit in limits.items() if limit}
    ).parquet(path)


@contextmanager
def _use_rocksdb_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults to unset state store configs while a starting query copies them."""
    with _query_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, ProgressMarker], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch.

    The query triggers every ``interval``. Without one, it processes all available input and stops.

    After a restart, Spark may replay the last batch with the same progress marker. Stored tables skip writes whose
    marker is already committed, so every batch takes effect exactly once.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            process_batch(batch_df, ProgressMarker(f"stream-{query_id}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_defaults(spark):
        return writer.option("checkpointLocation", checkpoint).start()
