"""Directory helpers and small versioned JSON documents on any Hadoop file system available to the session."""

from __future__ import annotations

import json
import re
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for directories that are only published once complete.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_UNSAFE_CHAR_PATTERN = re.compile(r"[^A-Za-z0-9_]|^_")
_ESCAPE_PATTERN = re.compile(r"-([0-9A-F]+)-")
# Revisions are bucketed so that finding the latest lists only one bucket, however long the history is.
_REVISIONS_PER_FOLDER = 1_000


def escape_table_name(name: str) -> str:
    """Escape a table name as a single non-hidden path segment, preventing path traversal such as ``../x``."""
    return _UNSAFE_CHAR_PATTERN.sub(lambda match: f"-{ord(match[0]):X}-", name)


def table_name(folder: str) -> str:
    """Return the table name for a directory name; the inverse of ``escape_table_name``."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), folder)


@cache
def _get_hadoop_handles(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way in every session."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(
        name
        for name in names
        if not name.startswith(".") and ("=" in name or not name.startswith("_"))
    )


def list_partition_folders(
    spark: SparkSession, folder: str, depth: int
) -> list[list[str]]:
    """Return the relative path segments of each partition directory ``depth`` levels below ``folder``."""
    if not depth:
        return [[]]
    fs, pattern = resolve_hadoop_path(spark, folder + "/*=*" * depth)
    return [
        entry.getPath().toString().split("/")[-depth:]
        for entry in fs.globStatus(pattern)
    ]


class VersionedDocument:
    """A JSON document stored as one numbered file per revision, so readers see each update atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest revision's number and content, or ``(0, None)`` if there are no revisions."""
        fs, pattern = resolve_hadoop_path(self.spark, f"{self.folder}/[0-9]*")
        for bucket in reversed(fs.globStatus(pattern) or []):
            if revisions := fs.globStatus(bucket.getPath().suffix("/[0-9]*.json")):
                latest_path = revisions[len(revisions) - 1].getPath()
                stream = fs.open(latest_path)
                try:
                    return int(latest_path.getName().removesuffix(".json")), json.loads(
                        stream.readAllBytes()
                    )
                finally:
                    stream.close()
        return 0, None

    def add(self, revision: int, content: dict) -> None:
        """Publish ``revision``. On file systems with atomic rename, fails if another writer published it first."""
        bucket = f"{self.folder}/{revision // _REVISIONS_PER_FOLDER:09d}"
        fs, temp_path = resolve_hadoop_path(
            self.spark, f"{bucket}/_draft-{uuid4().hex}"
        )
        _, final_path = resolve_hadoop_path(
            self.spark, f"{bucket}/{revision:012d}.json"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise FileExistsError(
                f"another writer has published revision {revision} of {self.folder}"
            )

    def superseded(self) -> list[str]:
        """Return the paths of all revisions except the latest."""
        buckets = [
            f"{self.folder}/{bucket}" for bucket in list_names(self.spark, self.folder)
        ]
        return [
            f"{bucket}/{name}"
            for bucket in buckets
            for name in list_names(self.spark, bucket)
        ][:-1]
