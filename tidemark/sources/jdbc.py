"""A JDBC source that reads a live SQL database in key-range pages over parallel connections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tidemark.model import find_column
from tidemark.operators.schema import conform_to_schema
from tidemark.runtime import CONCURRENT_TABLES
from tidemark.sources.base import Source
from tidemark.sources.catalog import LISTING_SCHEMA, Catalog

_LISTING_QUERY = """
SELECT t.table_schema, t.table_name, t.table_type, c.column_name, c.ordinal_position, c.data_type,
       c.character_maximum_length, c.numeric_precision, c.numeric_scale
FROM information_schema.tables t
LEFT JOIN information_schema.columns c ON c.table_schema = t.table_schema AND c.table_name = t.table_name
"""
# Types whose values round-trip exactly as SQL literals, so they can be used as page boundaries.
_SORTABLE_TYPES = IntegralType | DecimalType | StringType | DateType | TimestampNTZType
_FETCH_SIZE = 10_000
_ALL_ROWS_PREDICATE = "1 = 1"

type KeyValue = int | Decimal | str | date | datetime


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_literal(value: KeyValue) -> str:
    if isinstance(value, date):
        return f"CAST('{value}' AS {'TIMESTAMP' if isinstance(value, datetime) else 'DATE'})"
    return (
        "'" + value.replace("'", "''") + "'"
        if isinstance(value, str)
        else f"{Decimal(value):f}"
    )


def _build_boundary_predicate(
    keys: Sequence[str], boundary: Sequence[KeyValue], operator: str
) -> str:
    """Build a predicate comparing a non-null key to ``boundary`` lexicographically. ``operator`` is ``>=`` or ``<``."""
    (key, *remaining_keys), value = keys, _sql_literal(boundary[0])
    if not remaining_keys:
        return f"{key} {operator} {value}"
    return f"({key} {operator[0]} {value} OR {key} = {value} AND {_build_boundary_predicate(remaining_keys, boundary[1:], operator)})"


def build_key_range_predicates(
    keys: Sequence[str], boundaries: Sequence[Sequence[KeyValue]]
) -> list[str]:
    """Build predicates that split the key range at ascending ``boundaries``, so every key matches exactly one.

    Keys containing a null match the last predicate. Boundaries containing a backslash are skipped, because escaping
    rules differ between databases.
    """
    valid_boundaries = [
        boundary
        for boundary in dict.fromkeys(map(tuple, boundaries))
        if not any("\\" in str(value) for value in boundary)
    ]
    if not valid_boundaries:
        return [_ALL_ROWS_PREDICATE]
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    range_conditions = [
        (
            keys_not_null,
            start and _build_boundary_predicate(keys, start, ">="),
            end and _build_boundary_predicate(keys, end, "<"),
        )
        for start, end in pairwise([None, *valid_boundaries, None])
    ]
    return [
        *[" AND ".join(filter(None, conditions)) for conditions in range_conditions],
        f"NOT ({keys_not_null})",
    ]


@dataclass(frozen=True)
class JdbcSource(Source):
    """A schema in a database that supports ``information_schema`` and standard SQL quoting.

    Pages are key ranges, split at quantiles that the database computes in its own sort order, so they are evenly
    sized regardless of key distribution. A row updated during the extract stays on the same page, which paging by
    offset or watermark range would not guarantee. If watermark columns have a time zone, the connection must use UTC.

    Attributes:
        options: additional Spark JDBC reader options, such as ``user`` and ``password``.
        page_rows: the target number of rows per query; 0 reads each table with a single query. One key per page is
            held in driver memory, so increase this for tables with many billions of rows.
        page_keys: the paging columns for each table. Defaults to the first integer, decimal, string, date or
            time-zone-naive timestamp column.
        max_connections: the maximum number of pages that a run reads concurrently, across all its tables.
    """

    reads_ranges = True

    spark: SparkSession
    url: str
    schema_name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    page_rows: int = 10_000
    max_connections: int = 25
    page_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def discover(self) -> Catalog:
        """Discover the schema's base tables from ``information_schema``."""
        return Catalog.from_listing(
            conform_to_schema(self._query(_LISTING_QUERY), LISTING_SCHEMA),
            self.schema_name,
        )

    def schema_names(self) -> list[str]:
        """Return the names of all database schemas that contain tables."""
        schemas_df = self._query(
            "SELECT DISTINCT table_schema FROM information_schema.tables"
        )
        return [name for (name,) in schemas_df.collect()]

    def shared_by(self, num_readers: int) -> JdbcSource:
        """Return a copy with the connection limit divided evenly among ``num_readers`` concurrent readers."""
        if num_readers > self.max_connections:
            raise ValueError(
                f"{self.max_connections} connections are too few; lower {CONCURRENT_TABLES} to match"
            )
        return replace(
            self, max_connections=self.max_connections // max(num_readers, 1)
        )

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""
        return self._paged(table, _ALL_ROWS_PREDICATE)

    def read_changed(
        self, table: str, watermark_column: str, after: datetime | None
    ) -> DataFrame:
        """Read the rows changed since ``after``, up to the maximum watermark value at the time of this call.

        Pages are read at different times. Without the upper bound, a later page could advance the watermark past
        a change that an earlier page missed. The bound defers all such changes to the next run.
        """
        column = self._column(table, watermark_column)
        if column is None:
            raise ValueError(f"the table has no watermark column {watermark_column}")
        max_watermark = self._greatest(table, column)
        if max_watermark is None or (after is not None and max_watermark <= after):
            return self._table(table, ["1 = 0"])
        lower_bound_clause = f" AND {column} > {_sql_literal(after)}" if after else ""
        return self._paged(
            table, f"{column} <= {_sql_literal(max_watermark)}{lower_bound_clause}"
        )

    def newest_change(self, table: str, watermark_column: str) -> datetime | None:
        """Return the maximum of the watermark column, computed in the database."""
        column = self._column(table, watermark_column)
        return self._greatest(table, column) if column else None

    def pages(self, table: str, condition: str = _ALL_ROWS_PREDICATE) -> list[str]:
        """Return the predicates that split the rows matching ``condition`` into pages."""
        sortable_columns = [
            column.name
            for column in self._table(table).schema
            if isinstance(column.dataType, _SORTABLE_TYPES)
        ]
        keys = [
            _quote_identifier(name)
            for name in self.page_keys.get(table, sortable_columns[:1])
        ]
        if not (keys and self.page_rows):
            return [condition]
        keys_sql = ", ".join(keys)
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        keys_query = f"SELECT {keys_sql} FROM {self._name(table)} WHERE {condition} AND {keys_not_null}"
        # Derby does not support ORDER BY inside OVER (), so the sort goes in the subquery instead.
        order_clauses = (
            ("", f"ORDER BY {keys_sql}")
            if self.url.startswith("jdbc:derby:")
            else (f"ORDER BY {keys_sql}", "")
        )
        ranked_query = f"SELECT {keys_sql}, ROW_NUMBER() OVER ({order_clauses[0]}) - 1 AS rows_before FROM ({keys_query} {order_clauses[1]}) keyed"
        boundaries_query = f"SELECT * FROM ({ranked_query}) ranked WHERE rows_before > 0 AND MOD(rows_before, {self.page_rows}) = 0"
        boundary_rows = sorted(
            self._query(boundaries_query).collect(), key=lambda row: row[-1]
        )
        return [
            f"{condition} AND {predicate}"
            for predicate in build_key_range_predicates(
                keys, [row[:-1] for row in boundary_rows]
            )
        ]

    def _paged(self, table: str, condition: str) -> DataFrame:
        return self._table(table, self.pages(table, condition)).coalesce(
            self.max_connections
        )

    def _column(self, table: str, column_name: str) -> str | None:
        resolved_name = find_column(self._table(table).columns, column_name)
        return _quote_identifier(resolved_name) if resolved_name else None

    def _greatest(self, table: str, column: str) -> datetime | None:
        return self._query(
            f"SELECT CAST(MAX({column}) AS TIMESTAMP) AS newest FROM {self._name(table)}"
        ).first()[0]

    def _name(self, table: str) -> str:
        return f"{_quote_identifier(self.schema_name)}.{_quote_identifier(table)}"

    def _table(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self._load(self._name(table), predicates)

    def _query(self, statement: str) -> DataFrame:
        return self._load(f"({statement}) answer")

    def _load(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(_FETCH_SIZE),
            **self.options,
        }
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )
