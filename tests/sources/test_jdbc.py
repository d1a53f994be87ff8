"""Tests for JDBC extraction from a database with concurrent writes.

The tests use in-memory Derby, which ships with Spark. It runs embedded in the test JVM and opens no port.
"""

from collections import Counter
from uuid import uuid4

import duckdb
import pytest

from tests.sales.awkward import write_tables
from tests.support import day, collect_sorted_rows, values
from tidemark import HistoryTables, JdbcSource, Replica, ReplicationConfig, TableFilter
from tidemark.plans.replicate import discover_table_loads
from tidemark.sales.loading import DATABASE_URL, live_database_extract
from tidemark.sources.jdbc import build_key_range_predicates

ITEMS = '"sales"."items"'
SETUP_STATEMENTS = [
    f'CREATE TABLE {ITEMS} ("id" BIGINT, "price" DECIMAL(15, 2), "updated_at" TIMESTAMP)',
    f"INSERT INTO {ITEMS} VALUES "
    + ", ".join(f"({key}, 1.50, '{day(key)}')" for key in range(1, 41)),
    "CREATE TABLE information_schema.tables (table_schema VARCHAR(9), table_name VARCHAR(9), table_type VARCHAR(10))",
    "INSERT INTO information_schema.tables VALUES ('sales', 'items', 'BASE TABLE'), ('sales', 'cheap', 'VIEW')",
    """CREATE TABLE information_schema.columns (
        table_schema VARCHAR(9), table_name VARCHAR(9), column_name VARCHAR(10), ordinal_position INT,
        data_type VARCHAR(30), character_maximum_length INT, numeric_precision INT, numeric_scale INT)""",
    """INSERT INTO information_schema.columns VALUES
        ('sales', 'items', 'id', 1, 'bigint', NULL, 64, 0), ('sales', 'items', 'price', 2, 'numeric', NULL, 15, 2),
        ('sales', 'items', 'updated_at', 3, 'timestamp without time zone', NULL, NULL, NULL)""",
]


@pytest.fixture
def database(spark):
    """Create a database and yield its JDBC URL and a function that executes SQL against it."""
    url = f"jdbc:derby:memory:{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    execute = connection.createStatement().execute
    for statement in SETUP_STATEMENTS:
        execute(statement)
    yield url, execute
    connection.close()


@pytest.mark.parametrize(
    "cuts",
    [
        [],
        [("a", 1)],
        [("", 0), ("a", -5), ("a", -5), ("a", 20), ("b\\", 1), ("it's", 2)],
    ],
)
def test_each_key_matches_exactly_one_range_predicate(cuts):
    match_count_sql = " + ".join(
        f"coalesce({predicate}, false)::INT"
        for predicate in build_key_range_predicates(["code", "k"], cuts)
    )
    keys_sql = "unnest(['', 'a', 'b', 'it''s', 'z', NULL]) codes(code), unnest(range(-9, 30) || [NULL]) numbers(k)"
    assert duckdb.sql(
        f"SELECT DISTINCT {match_count_sql} FROM {keys_sql}"
    ).fetchall() == [(1,)]


@pytest.mark.parametrize(
    "page_keys", [{}, {"codes": ["id"]}, {"codes": ["site", "id"]}]
)
def test_pages_are_balanced_for_string_skewed_and_composite_keys(
    spark, database, page_keys
):
    url, execute = database
    execute(
        'CREATE TABLE "sales"."codes" ("code" VARCHAR(9), "id" BIGINT, "site" CHAR(1))'
    )
    rows = [
        f"('o''{key}', {key if key else 10**15}, '{'AB'[key % 2]}')"
        for key in range(30)
    ]
    execute(f'INSERT INTO "sales"."codes" VALUES {", ".join(rows)}, (NULL, NULL, NULL)')
    paged_df = JdbcSource(spark, url, "sales", page_rows=10, page_keys=page_keys).read(
        "codes"
    )
    assert sorted(Counter(values(paged_df, "spark_partition_id()")).values()) == [
        1,
        10,
        10,
        10,
    ]


def test_connection_limit_is_split_across_tables(spark, database, warehouse):
    url, execute = database
    for schema, table in [("sales", "more"), ("sales2", "items")]:
        execute(
            f"INSERT INTO information_schema.tables VALUES ('{schema}', '{table}', 'BASE TABLE')"
        )
    config = ReplicationConfig(tables=TableFilter(schemas="sales%"))
    replica = Replica(
        JdbcSource(spark, url, "sales", max_connections=7), warehouse, config
    )
    loads = discover_table_loads(replica.source, warehouse, config)
    connections_by_table = {
        name: load.source.source.max_connections for name, load in loads.items()
    }
    assert connections_by_table == {
        "sales.items": 2,
        "sales.more": 2,
        "sales2.items": 2,
    }
    with pytest.raises(ValueError, match="too few"):
        discover_table_loads(
            JdbcSource(spark, url, "sales", max_connections=1),
            warehouse,
            ReplicationConfig(),
        )


def test_partition_count_is_capped_by_max_connections(spark, database):
    items_df = JdbcSource(
        spark, database[0], "sales", page_rows=5, max_connections=3
    ).read("items")
    assert values(items_df, "id") == list(range(1, 41))
    assert len(set(values(items_df, "spark_partition_id()"))) == 3


def test_concurrent_changes_are_deferred_to_next_extract(spark, database):
    url, execute = database
    source = JdbcSource(spark, url, "sales", page_rows=10)
    extract_df = source.read_changed("items", "updated_at", day(20))
    execute(f"""UPDATE {ITEMS} SET "updated_at" = '{day(50)}' WHERE "id" IN (2, 30)""")
    execute(f"INSERT INTO {ITEMS} VALUES (99, 2, '{day(51)}')")
    assert values(extract_df, "id") == [key for key in range(21, 41) if key != 30]
    assert values(source.read_changed("items", "updated_at", day(40)), "id") == [
        2,
        30,
        99,
    ]


def test_history_tracks_database_updates(spark, database, warehouse):
    url, execute = database
    replica = Replica(JdbcSource(spark, url, "sales", page_rows=10), warehouse)
    loaded_counts = [
        replica.replicate().raise_on_failure().tables[0].rows_loaded for _ in range(2)
    ]
    execute(
        f"""UPDATE {ITEMS} SET "price" = 9, "updated_at" = '{day(50)}' WHERE "id" = 2"""
    )
    loaded_counts.append(replica.replicate().tables[0].rows_loaded)
    assert loaded_counts == [40, 0, 1]
    assert collect_sorted_rows(
        HistoryTables(warehouse, "items").lookup(2), "version", "price"
    ) == [(1, 1.5), (2, 9)]
    assert replica.validate().summary == "8 passed, 0 failed, 8 total"


def test_sales_extract_reads_configured_database(spark, database, tmp_path):
    session = spark.newSession()
    session.conf.set(DATABASE_URL, database[0])
    report_df = live_database_extract(session, str(write_tables(tmp_path, size=0)))
    assert collect_sorted_rows(report_df) == [
        ("items", "database", "loaded", 40, None, day(40), None)
    ]
