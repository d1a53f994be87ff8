"""DuckDB SQL equivalents of the loading jobs."""

from __future__ import annotations

from tidemark.sales.shared_sql import (
    SOURCE_COLUMNS,
    columns,
    truncate_to_millis,
    union_per_table,
    history,
    key,
    union_landing_with_source,
    rows_after_watermark,
    read_time,
    stored_watermark,
    to_epoch_millis,
)


def _profile_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {position} AS column_no, count(*) AS row_count,
            count(*) - count({name}) AS null_count, max(updated_at) AS max_watermark FROM src_{table}"""
        for position, name in enumerate(SOURCE_COLUMNS[table], start=1)
    )


SOURCE_INVENTORY = f"""
SELECT table_name, column_name, column_no, data_type, row_count, null_count, max_watermark
FROM ({union_per_table(_profile_sql)})
LEFT JOIN (SELECT * FROM source_catalog WHERE table_schema = 'sales') USING (table_name, column_name)
"""

SOURCE_DUPLICATE_KEYS = union_per_table(lambda table: f"""
    SELECT {key(table)} AS row_key, count(*) AS row_count, count(DISTINCT ({columns(table)})) AS distinct_rows,
           max(updated_at) AS latest_updated_at,
           count(DISTINCT ({columns(table)})) FILTER (updated_at IS NOT DISTINCT FROM latest) > 1 AS ambiguous
    FROM (SELECT *, max(updated_at) OVER (PARTITION BY {key(table)}) AS latest FROM src_{table})
    GROUP BY 1 HAVING count(*) > 1""")

LANDING_TYPE = """CASE
    WHEN lower(data_type) IN ('smallint', 'bigint', 'boolean', 'date') THEN lower(data_type)
    WHEN lower(data_type) = 'integer' THEN 'int'
    WHEN lower(data_type) = 'real' THEN 'float'
    WHEN lower(data_type) = 'double precision' THEN 'double'
    WHEN lower(data_type) = 'timestamp without time zone' THEN 'timestamp_ntz'
    WHEN lower(data_type) = 'timestamp with time zone' THEN 'timestamp'
    WHEN lower(data_type) = 'numeric' AND numeric_precision BETWEEN 1 AND 38
         AND numeric_scale BETWEEN 0 AND numeric_precision
        THEN 'decimal(' || numeric_precision || ',' || numeric_scale || ')'
    ELSE 'string' END"""

LANDING_TABLES_CREATE = f"""
WITH listed AS (
    SELECT * FROM source_catalog
    WHERE table_schema = 'sales' AND table_type = 'BASE TABLE' AND column_name IS NOT NULL
    QUALIFY table_name = min(table_name) OVER (PARTITION BY upper(table_name))),
load_columns(place, column_name, landing_type) AS (VALUES
    (1, 'source_system', 'string'), (2, 'source_table', 'string'), (3, 'source_schema', 'string'),
    (4, 'replication_mode', 'string'), (5, 'ingested_at', 'timestamp_ntz'))
SELECT upper(table_name) AS landing_table,
       row_number() OVER (PARTITION BY table_name ORDER BY place, ordinal NULLS LAST, column_name)::INT AS column_no,
       column_name, landing_type
FROM (SELECT table_name, 0 AS place, column_name, {LANDING_TYPE} AS landing_type, ordinal_position AS ordinal
      FROM listed WHERE lower(column_name) NOT IN (SELECT column_name FROM load_columns)
      UNION ALL
      SELECT *, NULL FROM (SELECT DISTINCT table_name FROM listed), load_columns)
"""

GOLD_MIRROR_LOAD = """
SELECT *, 'SOURCE_DW' AS source_system, 'orders' AS source_table, 'sales' AS source_schema,
       'gold_mirror' AS replication_mode, TIMESTAMP '2025-07-01 00:15:00' AS ingested_at
FROM src_orders
"""


def _source_stats_sql(table: str) -> str:
    return f"""SELECT {stored_watermark(table)} AS stored_max, max(updated_at) AS source_max,
        count(*) AS all_rows, count(updated_at) AS dated_rows FROM src_{table}"""


GOLD_MIRROR_CHANGE_GATE = f"""
WITH first_cycle AS (
    SELECT 1 AS cycle_no, *, coalesce(stored_max IS NULL OR source_max > stored_max, false) AS reloaded
    FROM ({union_per_table(_source_stats_sql)}))
SELECT cycle_no, table_name, stored_max, source_max, reloaded, if(reloaded, all_rows, 0) AS rows_loaded
FROM (SELECT * FROM first_cycle
      UNION ALL
      SELECT * REPLACE (2 AS cycle_no, if(reloaded, source_max, stored_max) AS stored_max,
                        reloaded AND source_max IS NULL AS reloaded) FROM first_cycle)
"""


def _extracted_rows_sql(table: str) -> str:
    return (
        f"SELECT {key(table)} AS row_key, updated_at FROM {rows_after_watermark(table)}"
    )


CDC_INCREMENTAL_LOAD = f"""
SELECT row_key, updated_at, 'SOURCE_DW' AS source_system, table_name AS source_table, 'sales' AS source_schema,
       'cdc' AS replication_mode, TIMESTAMP '2025-07-01' AS ingested_at,
       max(updated_at) OVER (PARTITION BY table_name) AS watermark
FROM ({union_per_table(_extracted_rows_sql)})
"""

REPLICATE_SCHEMA_RUN = f"""
SELECT table_name,
       CASE WHEN listed = 0 THEN 'skipped' WHEN all_rows IS NULL THEN 'failed' ELSE 'loaded' END AS status,
       if(status = 'loaded', dated_rows, 0) AS rows_loaded, if(status = 'loaded', source_max, NULL) AS watermark,
       CASE status WHEN 'skipped' THEN 'the catalog lists no columns'
                   WHEN 'failed' THEN 'FileNotFoundError: the source has no data for table ' || table_name
       END AS message
FROM (SELECT table_name, count(column_name) AS listed FROM source_catalog
      WHERE table_schema = 'sales' AND table_type = 'BASE TABLE' GROUP BY 1)
LEFT JOIN ({union_per_table(_source_stats_sql)}) USING (table_name)
WHERE lower(table_name) IN ('customers', 'orders', 'products', 'sealed_bids', 'unit_codes', 'open_orders')
"""

_PAST_WATERMARKS = union_per_table(lambda table: f"""
    SELECT count(*) AS waiting, {stored_watermark(table)} AS stored,
           coalesce(max(updated_at), {stored_watermark(table)}) AS newest
    FROM {rows_after_watermark(table)}""")

LIVE_DATABASE_EXTRACT = f"""
SELECT table_name, 'unloaded files' AS source,
       CASE WHEN listed = 0 THEN 'skipped' WHEN waiting IS NULL THEN 'failed' ELSE 'loaded' END AS status,
       if(status = 'loaded', waiting, 0) AS rows_loaded, if(status = 'loaded', stored, NULL) AS previous_watermark,
       if(status = 'loaded', newest, NULL) AS watermark,
       CASE status WHEN 'skipped' THEN 'the catalog lists no columns'
                   WHEN 'failed' THEN 'FileNotFoundError: the source has no data for table ' || table_name
       END AS message
FROM (SELECT table_name, count(column_name) AS listed FROM source_catalog
      WHERE table_schema = 'sales' AND table_type = 'BASE TABLE' GROUP BY 1)
LEFT JOIN ({_PAST_WATERMARKS}) USING (table_name)
"""

SCD2_REPLICATION_CYCLE = f"""
SELECT {columns("customers")}, version, version - coalesce(versions_before, 0) AS versions_added
FROM {history("customers", union_landing_with_source("customers", rows_after_watermark("customers")))}
LEFT JOIN (SELECT customer_id, count(*) AS versions_before FROM {history("customers")} GROUP BY 1) USING (customer_id)
WHERE is_current
"""

CDC_STATE_RESET_RESYNC = f"""
SELECT order_id, version, row_hash, order_status, total_amount, effective_from, is_current
FROM {history("orders", union_landing_with_source("orders", "src_orders"))} ANTI JOIN {history("orders")} USING (order_id, row_hash)
"""

EXTRACT_OVERLAP_REREAD = f"""
SELECT order_id, updated_at,
       CASE WHEN EXISTS (SELECT 1 FROM raw_orders r WHERE r.order_id = s.order_id
                         AND {truncate_to_millis(read_time("r.updated_at"))} = {truncate_to_millis("s.updated_at")}) THEN 'known'
            WHEN updated_at <= {stored_watermark("orders")} THEN 'recovered' ELSE 'new' END AS kind,
       count(*) AS source_rows
FROM src_orders s
WHERE updated_at > coalesce({stored_watermark("orders")} - INTERVAL 24 HOUR, '-infinity')
GROUP BY ALL
"""


def _landing_stats_sql(table: str) -> str:
    return f"""SELECT max(changed_at) AS landed_max, count(DISTINCT {key(table)}) AS keys_at_max,
        {stored_watermark(table)} AS stored_max
        FROM (SELECT *, {read_time("updated_at")} AS changed_at FROM raw_{table} WHERE changed_at <= ingested_at
              QUALIFY changed_at = max(changed_at) OVER ())"""


WATERMARK_STATE_RECOVER = f"""
SELECT *, CASE WHEN stored_max IS NULL OR landed_max IS NULL THEN 'unknown' WHEN stored_max < landed_max THEN 'behind'
               WHEN stored_max = landed_max THEN 'equal' ELSE 'ahead' END AS status
FROM ({union_per_table(_landing_stats_sql)})
"""

EXTRACT_PAGED = """
SELECT row_number() OVER (ORDER BY updated_at, order_id) AS row_no, (row_no - 1) // 10000 AS page_no,
       order_id, updated_at
FROM src_orders WHERE updated_at IS NOT NULL
"""

BACKFILL_ROUNDS = """
WITH RECURSIVE places AS (
    SELECT updated_at, row_number() OVER (ORDER BY updated_at) AS place, count(*) OVER (ORDER BY updated_at) AS through,
           count(*) OVER () AS total
    FROM src_customers WHERE updated_at IS NOT NULL),
steps(round_no, from_watermark, to_watermark, rows_loaded, done) AS (
    SELECT 0, NULL::TIMESTAMP, NULL::TIMESTAMP, 0::BIGINT, 0::BIGINT
    UNION ALL
    SELECT round_no + 1, to_watermark, updated_at, through - done, through
    FROM steps JOIN places ON done < total AND place = least(done + (total + 19) // 20, total))
SELECT round_no, from_watermark, to_watermark, rows_loaded FROM steps WHERE round_no > 0
"""

EXTRACT_TO_JSON_RECORDS = f"""
SELECT * REPLACE (annual_revenue::VARCHAR AS annual_revenue, {to_epoch_millis("created_at")}::VARCHAR AS created_at,
                  {to_epoch_millis("updated_at")}::VARCHAR AS updated_at, is_deleted::VARCHAR AS is_deleted),
       'SOURCE_DW' AS source_system, 'customers' AS source_table, 'sales' AS source_schema,
       'gold_mirror' AS replication_mode, '2025-07-01 00:00:00' AS ingested_at
FROM src_customers
"""
