"""A small test catalog with edge-case table and column names, and a helper to build its feed records."""

from __future__ import annotations

from tests.support import day
from tidemark.sources.catalog import Catalog, SourceColumn

CATALOG = Catalog.of(
    "shop",
    {
        "items": (
            SourceColumn("id", "bigint"),
            SourceColumn("name", "character varying", max_length=5),
            SourceColumn("updated_at", "timestamp without time zone"),
        ),
        "price/list": (
            SourceColumn("order", "smallint"),
            SourceColumn("net.price", "numeric", precision=4, scale=2),
            SourceColumn("source_system", "text"),
        ),
        "hidden": (),
    },
)


def record(record_id: int, payload: str | None, table: str = "items") -> tuple:
    """Build a feed row with ``day(record_id)`` as its fetch time."""
    return record_id, "shop", table, day(record_id), payload
