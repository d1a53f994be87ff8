"""Scratch storage for intermediate results in the shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import timedelta
from time import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidemark.files import NO_SUCCESS_FILE_OPTIONS, resolve_hadoop_path
from tidemark.runtime import is_small

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``."""
    path = f"{_get_checkpoint_dir(spark)}/tidemark-{purpose}-{uuid4().hex}"
    if (scoped_paths := _scoped_folders.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the paths ``new_scratch_path`` allocated in this block, so long-running jobs do not leak them."""
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def find_stale_scratch_tables(
    spark: SparkSession, max_age: timedelta = timedelta(days=7)
) -> list[str]:
    """Return the paths of intermediate tables older than ``max_age``.

    Tables created outside a scratch scope are not deleted automatically, since a result may still read from them.
    """
    file_system, pattern = resolve_hadoop_path(
        spark, f"{_get_checkpoint_dir(spark)}/tidemark-{{stage,result}}-*"
    )
    cutoff_millis = 1000 * (time() - max_age.total_seconds())
    statuses = file_system.globStatus(pattern) or []
    return [
        status.getPath().toString()
        for status in statuses
        if status.getModificationTime() < cutoff_millis
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving joins accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough to recompute."""
    return df if is_small(df) else materialize(df)
