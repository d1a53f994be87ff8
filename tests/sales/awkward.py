"""Generate a small sales dataset that covers edge cases. All rows are synthetic test data.

Values are drawn from small pools, so ties, duplicates and reverts to earlier values are common. A hot key accounts
for a third of each table, timestamps fall on report boundaries, and some strings are deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import day, to_millis_string
from tidemark.model import OPEN_END_TIMESTAMP
from tidemark.sales.tables import (
    LANDING_SCHEMAS,
    LEGACY_ENRICHED_SCHEMA,
    LEGACY_HISTORY_SCHEMA,
    REPLICATED_TABLES,
    SPECS,
)
from tidemark.sinks.watermarks import STATE_SCHEMA
from tidemark.sources.catalog import LISTING_SCHEMA
from tidemark.sources.json_records import FEED_SCHEMA

_HOT_KEY = 1
_KEYS = [-17, -1, 0, *range(2, 28), 2**33]
_TIMES = [
    *map(
        day,
        [
            -40,
            0,
            3,
            3.5,
            17,
            31,
            45,
            59,
            80,
            99,
            120,
            151,
            155,
            160,
            166,
            170,
            181,
            200,
        ],
    ),
    datetime(1969, 12, 31, 23, 59, 59, 998_500),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 15, 12, 0, 0, 123_456),
]
_VALUE_POOLS = {
    "string": [
        "Acme",
        " acme ",
        "ACME",
        "Straße",
        "Ünï 株",
        "a|b",
        "a",
        "b|a",
        'say "hi" \\',
        "two\nlines",
        "",
    ],
    "decimal": [
        *map(
            Decimal,
            [
                "0.00",
                "0.01",
                "0.02",
                "-12.50",
                "1999999.99",
                "2000000.00",
                "10000000.00",
            ],
        )
    ],
    "integer": [-3, 0, 1, 7],
    "boolean": [False, False, False, True],
    "timestamp_ntz": _TIMES,
}
_UNREADABLE = ["", "n/a", "2025-02-30", "1e3", "12,5"]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "not json",
    "[1]",
    '{"order_id": 1',
    '{"order_id": 1} {}',
    "{}",
]
_SQL_TYPES = {
    "long": "bigint",
    "integer": "INTEGER",
    "decimal": "numeric",
    "string": "character varying",
    "boolean": "boolean",
    "timestamp_ntz": "timestamp without time zone",
}


class _TableGenerator:
    def __init__(self, seed: int, size: int) -> None:
        self.random, self.size = Random(seed), size

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def value(self, type_name: str):
        if type_name == "long":
            return _HOT_KEY if self.sometimes(1 / 3) else self.random.choice(_KEYS)
        return self.random.choice(_VALUE_POOLS[type_name])

    def row(self, schema: StructType) -> dict:
        row = {
            field.name: (
                None if self.sometimes(0.1) else self.value(field.dataType.typeName())
            )
            for field in schema
        }
        return row | {schema.names[0]: self.value("long")}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + rows[::5] + rows[:1] * (len(rows) // 4)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def spelled(self, value):
        """Serialize a boolean, decimal or timestamp in a random raw format, occasionally an unparseable one."""
        if isinstance(value, bool):
            variants = ["true", " Y", "1"] if value else ["false", "false", "NO ", "f"]
        elif isinstance(value, Decimal):
            variants = [str(value), str(value), f" {value}4 "]
        elif isinstance(value, datetime):
            variants = [
                to_millis_string(value),
                to_millis_string(value),
                value.isoformat(),
                f" {value} ",
            ]
        else:
            return value
        return self.random.choice(_UNREADABLE if self.sometimes(0.05) else variants)

    def arrival(self, changed_at: datetime | None) -> datetime | None:
        if changed_at and self.sometimes(0.6):
            return changed_at + timedelta(minutes=self.random.choice([0, 5, 11, 90]))
        return None if self.sometimes(0.2) else self.value("timestamp_ntz")

    def landing(self, changes: list[dict]) -> list[dict]:
        rows = []
        for change in changes:
            raw_row = {name: self.spelled(value) for name, value in change.items()}
            colliding_rows = [raw_row]
            if self.sometimes(0.2):
                colliding_rows.append(
                    {
                        name: None if value == "" else value
                        for name, value in raw_row.items()
                    }
                )
            if "industry" in raw_row and self.sometimes(0.1):
                colliding_rows += [
                    raw_row | {"company_name": a, "industry": b}
                    for a, b in [("a|b", "c"), ("a", "b|c")]
                ]
            rows += [
                row | {"ingested_at": self.arrival(change["updated_at"])}
                for row in colliding_rows
            ]
        return self.with_repeats(rows)

    def stock(self) -> list[dict]:
        def make_overrides() -> dict:
            return {
                "site_code": self.random.choice(["A", "a ", ""]),
                "ingested_at": self.random.choice(_TIMES[:9]),
            }

        return self.with_repeats(
            [
                self.row(SPECS["stock"].columns) | make_overrides()
                for _ in range(self.size)
            ]
        )

    def record(self, record_id: int) -> dict:
        table = self.random.choice(
            ["customers", "customers", "orders", "orders", "products"]
        )
        row = self.row(SPECS[table].columns) | (
            {"credit_grade": "B"} if self.sometimes(0.2) else {}
        )
        fields = {
            name: self.spelled(value)
            for name, value in row.items()
            if not self.sometimes(0.04)
        }
        return {
            "record_id": record_id,
            "source_schema": "archive" if self.sometimes(0.05) else "sales",
            "source_table": (
                self.random.choice(["Orders", "recent", "sealed_bids"])
                if self.sometimes(0.1)
                else table
            ),
            "fetched_at": self.value("timestamp_ntz"),
            "payload": (
                self.random.choice(_MALFORMED_PAYLOADS)
                if self.sometimes(0.1)
                else json.dumps(fields)
            ),
        }

    def legacy_history(self) -> list[dict]:
        rows = []
        for key in [_HOT_KEY, *_KEYS][: self.size]:
            starts = [
                day(offset)
                for offset in range(
                    40 if key == _HOT_KEY else self.random.randint(1, 4)
                )
            ]
            for version, (start, end) in enumerate(
                zip(starts, [*starts[1:], OPEN_END_TIMESTAMP]), start=1
            ):
                scd2_fields = dict(
                    effective_from=start,
                    effective_to=end,
                    is_current=end == OPEN_END_TIMESTAMP,
                    version=version,
                )
                if self.sometimes(0.15):
                    faults = [
                        {"version": 1},
                        {"effective_to": day(2.5)},
                        *({name: None} for name in scd2_fields),
                    ]
                    scd2_fields |= self.random.choice(faults)
                num_copies = (
                    self.random.choice([0, 2, 12]) if self.sometimes(0.1) else 1
                )
                rows += [
                    self.row(LEGACY_HISTORY_SCHEMA) | scd2_fields | {"customer_id": key}
                ] * num_copies
        return rows

    def incomplete(self, entry: dict) -> dict:
        """Return a catalog entry with column-level fields randomly set to null."""
        return entry | {
            name: None for name in LISTING_SCHEMA.names[3:] if self.sometimes(0.06)
        }

    def all(self) -> dict[str, tuple[StructType, list[dict]]]:
        enriched_rows = [
            self.row(LEGACY_ENRICHED_SCHEMA) for _ in range(self.size // 3)
        ]
        tables = {
            "raw_stock": (LANDING_SCHEMAS["stock"], self.stock()),
            "extract_feed": (
                FEED_SCHEMA,
                self.with_repeats([self.record(700 * n) for n in range(self.size)]),
            ),
            "legacy_history": (LEGACY_HISTORY_SCHEMA, self.legacy_history()),
            "legacy_enriched": (
                LEGACY_ENRICHED_SCHEMA,
                self.with_repeats(enriched_rows),
            ),
            "source_catalog": (
                LISTING_SCHEMA,
                [*map(self.incomplete, _make_listing())],
            ),
            "revised_catalog": (LISTING_SCHEMA, _make_revised_listing()),
            "sync_state": (STATE_SCHEMA, _make_sync_state()),
        }
        for table in REPLICATED_TABLES:
            changes = [self.row(SPECS[table].columns) for _ in range(self.size)]
            tables[f"src_{table}"] = SPECS[table].columns, self.with_repeats(
                changes[: self.size // 2]
            )
            tables[f"raw_{table}"] = LANDING_SCHEMAS[table], self.landing(
                changes[self.size // 8 :]
            )
        return tables


def _make_listing() -> list[dict]:
    rows = [
        (
            "sales",
            table,
            "BASE TABLE",
            field.name,
            ordinal_position,
            _SQL_TYPES[field.dataType.typeName()],
            9,
            15,
            2,
        )
        for table in REPLICATED_TABLES
        for ordinal_position, field in enumerate(SPECS[table].columns, start=1)
    ]
    rows += [
        ("sales", "sealed_bids", "BASE TABLE", *[None] * 6),
        ("sales", "recent", "VIEW", "order_id", 1, "bigint", None, None, None),
        ("sales", "unit_codes", "BASE TABLE", "select", None, "numeric", None, 40, 2),
        (
            "sales",
            "unit_codes",
            "BASE TABLE",
            "Source_System",
            2,
            "text",
            None,
            None,
            None,
        ),
        ("sales", "unit_codes", "BASE TABLE", "unit code", 1, None, None, None, None),
        ("archive", "orders", "BASE TABLE", "order_id", 1, "bigint", None, None, None),
    ]
    return [dict(zip(LISTING_SCHEMA.names, row, strict=True)) for row in rows]


def _make_revised_listing() -> list[dict]:
    schema_changes = {
        ("customers", "annual_revenue"): {"numeric_precision": 21, "numeric_scale": 4},
        ("customers", "created_at"): {
            "data_type": "text",
            "character_maximum_length": None,
        },
        ("customers", "region"): {"column_name": "credit_grade"},
        ("orders", "quantity"): {"data_type": "smallint"},
        ("orders", "product_name"): {"character_maximum_length": 99},
        ("products", "list_price"): {"data_type": "double precision"},
        ("recent", "order_id"): {"table_type": "BASE TABLE"},
    }
    retained_entries = [
        entry for entry in _make_listing() if entry["table_name"] != "unit_codes"
    ]
    return [
        entry | schema_changes.get((entry["table_name"], entry["column_name"]), {})
        for entry in retained_entries
    ]


def _make_sync_state() -> list[dict]:
    watermarks = {
        "customers": day(155),
        "orders": day(166),
        "products": None,
        "dropped": day(1),
    }
    return [
        dict(zip(STATE_SCHEMA.names, (table, "updated_at", value, day(167))))
        for table, value in watermarks.items()
    ]


def write_tables(output_dir: Path, size: int, seed: int = 1) -> Path:
    """Write all tables as Parquet with about ``size`` distinct rows each. Control tables are always populated."""
    for name, (schema, rows) in _TableGenerator(seed, size).all().items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return output_dir
