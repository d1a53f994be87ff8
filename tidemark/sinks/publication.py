"""Publish stored tables as Spark catalog views, which any session can query in plain SQL without this library.

Each view references its table's current data directories and is redefined after every load. Other sessions would cache
a table's file listing, but they resolve a view on each query, so they see every load without a ``REFRESH``.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemark.files import qualify_path
from tidemark.functions.names import quote_identifier
from tidemark.operators.schema import conversion_exprs
from tidemark.sinks.table import StoredTable

_INVALID_NAME_CHARS = re.compile(r"[^a-z0-9_]")


@dataclass(frozen=True)
class Publication:
    """The Spark catalog schemas in which a warehouse's tables are published.

    Attributes:
        landing_schema: holds each landing table under its own name.
        history_schema: holds ``<table>_scd2``, ``<table>_current`` and ``<table>_enriched``.
    """

    landing_schema: str = "raw"
    history_schema: str = "dim"


def to_catalog_name(name: str) -> str:
    """Sanitize a table name: ``SALES.ORDERS`` becomes ``sales__orders``; other invalid characters are hex-encoded."""
    return _INVALID_NAME_CHARS.sub(
        lambda match: "__" if match[0] == "." else f"_{ord(match[0]):x}_", name.lower()
    )


def _build_select_clause(source_schema: StructType, target_schema: StructType) -> str:
    return "SELECT " + ", ".join(
        f"{expr} AS {quote_identifier(name)}"
        for name, expr in conversion_exprs(source_schema, target_schema).items()
    )


def _query(spark: SparkSession, paths: list[str], target_schema: StructType) -> str:
    """Build a query that reads Parquet directories sharing one schema and conforms them to ``target_schema``."""
    parent_dir = posixpath.commonprefix(paths).rpartition("/")[0]
    relative_paths = ",".join(path.removeprefix(f"{parent_dir}/") for path in paths)
    path_glob = f"{qualify_path(spark, parent_dir)}/{relative_paths if len(paths) == 1 else f'{{{relative_paths}}}'}"
    return f"{_build_select_clause(spark.read.parquet(paths[0]).schema, target_schema)} FROM parquet.{quote_identifier(path_glob)}"


def publish_view(table: StoredTable, schema_name: str, view_name: str) -> str:
    """Create or update a view over the table's current snapshot, and return its qualified name.

    The catalog schema is created if it does not exist.
    """
    spark, schema = table.spark, table.schema
    subqueries = [_query(spark, paths, schema) for paths in table.locations()]
    query = (
        " UNION ALL ".join(subqueries)
        or f"{_build_select_clause(StructType(), schema)} WHERE false"
    )
    view_identifier = f"{quote_identifier(schema_name)}.{quote_identifier(to_catalog_name(view_name))}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema_name)}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_identifier) else 'CREATE'} VIEW {view_identifier} AS {query}"
    )
    return f"{schema_name}.{to_catalog_name(view_name)}"
