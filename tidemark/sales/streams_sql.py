"""DuckDB reference queries for the streaming jobs. Each job's final result equals a batch query over all rows."""

from __future__ import annotations

from tidemark.sales.feed_sql import (
    CHECKED_FEED,
    IS_SOURCE_COLUMN,
    checked_feed,
    payload_field,
    read_integer,
)
from tidemark.sales.history_sql import SCD2_CUSTOMERS_HISTORY
from tidemark.sales.loading_sql import LIVE_DATABASE_EXTRACT
from tidemark.sales.shared_sql import (
    CUSTOMER_VALUES,
    EFFECTIVE_TO_TEXT,
    SOURCE_COLUMNS,
    build_scd2_history,
    columns,
    current,
    read_flag,
    read_time,
    row_hash,
)

STREAM_FEED_INGEST = f"""
WITH {CHECKED_FEED}
SELECT record_id, row_key, updated_at, 'SOURCE_DW' AS source_system, source_table, source_schema,
       'cdc' AS replication_mode, date_trunc('second', fetched_at) AS ingested_at
FROM checked WHERE reason IS NULL
"""

STREAM_SCD2_HISTORY = SCD2_CUSTOMERS_HISTORY

_INTEGER_COLUMN_TYPES = {"customer_id": "BIGINT", "employee_count": "INT"}
_LANDED_FIELDS = ", ".join(
    (
        read_integer(payload_field(name), _INTEGER_COLUMN_TYPES[name])
        if name in _INTEGER_COLUMN_TYPES
        else payload_field(name)
    )
    for name in SOURCE_COLUMNS["customers"]
)

STREAM_FEED_TO_CURRENT = f"""
WITH {CHECKED_FEED},
landing AS (SELECT {columns("customers")} FROM raw_customers
            UNION ALL SELECT {_LANDED_FIELDS} FROM checked WHERE reason IS NULL AND source_table = 'customers')
SELECT customer_id, {CUSTOMER_VALUES}, created_at, updated_at FROM {current("customers", "landing")}
"""

STREAM_CURRENT_UPSERT = f"SELECT {columns('orders')} FROM {current('orders')}"

STREAM_ORDER_TOTALS = f"""
SELECT customer_id, order_status, count(*) AS orders, coalesce(sum(total_amount), 0) AS amount
FROM {current("orders")} GROUP BY ALL
"""

STREAM_SNAPSHOT_MIRROR = """
SELECT product_id, site_code, on_hand, reorder_level, ingested_at FROM raw_stock
WHERE ingested_at = (SELECT max(ingested_at) FROM raw_stock)
"""

STREAM_REDELIVERY_FILTER = f"""
SELECT DISTINCT product_id, row_hash, changed_at AS updated_at
FROM (SELECT product_id, {row_hash(SOURCE_COLUMNS["products"])} AS row_hash, {read_time("updated_at")} AS changed_at
      FROM raw_products)
WHERE changed_at IS NOT NULL
"""

STREAM_LOAD_MONITOR = """
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, source_schema, source_table,
       count(*) AS deliveries, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id)
           FILTER (CASE WHEN json_valid(payload) THEN json_type(payload) != 'OBJECT' ELSE true END)
           AS malformed_records,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM extract_feed GROUP BY ALL
"""

CONTINUOUS_TARGET_LAG = f"""
SELECT poll_no, table_name, status, if(poll_no = 1, rows_loaded, 0) AS rows_loaded, watermark,
       if(status = 'loaded', true, NULL) AS within_target, message
FROM ({LIVE_DATABASE_EXTRACT}), generate_series(1, 2) polls(poll_no)
"""

STREAM_MULTI_SCHEMA_REPLICA = f"""
WITH {checked_feed(schemas="sales%")},
contents AS (
    SELECT record_id, md5(string_agg(coalesce(text, ''), '|' ORDER BY place)) AS row_hash,
           bool_or(column_name = 'updated_at') AS dated,
           coalesce(max(text) FILTER (column_name = 'is_deleted'), 'false') AS flag
    FROM cells WHERE {IS_SOURCE_COLUMN} GROUP BY 1),
versions AS (
    SELECT source_schema, source_table, row_key, row_hash, {read_flag("flag")} AS is_deleted,
           min(if(dated, updated_at, date_trunc('second', fetched_at))) AS effective_from
    FROM checked JOIN contents USING (record_id) WHERE reason IS NULL AND source_table != 'tmp_reprice' GROUP BY ALL),
usable AS (FROM versions WHERE effective_from IS NOT NULL AND is_deleted IS NOT NULL)
SELECT source_schema, source_table, row_key, version, row_hash, is_deleted, effective_from, {EFFECTIVE_TO_TEXT},
       is_current
FROM {build_scd2_history("usable", "source_schema, source_table, row_key")}
"""
