"""DuckDB SQL queries that compute the expected results of the history jobs."""

from __future__ import annotations

from tidemark.sales.shared_sql import (
    CUSTOMER_VALUES,
    EFFECTIVE_TO_TEXT,
    SOURCE_COLUMNS,
    STOCK_HISTORY,
    TABLES,
    build_scd2_history,
    columns,
    current,
    union_per_table,
    unicode_upper,
    history,
    key,
    ascending_row_order,
    rows_after_watermark,
    read_flag,
    read_money,
    read_time,
    row_hash,
    tier,
)

_SCD2_COLUMNS_SQL = f"effective_from, {EFFECTIVE_TO_TEXT}, is_current, version"

SCD2_CUSTOMERS_HISTORY = (
    f"SELECT {columns('customers')}, {_SCD2_COLUMNS_SQL} FROM {history('customers')}"
)

SCD2_CUSTOMERS_CURRENT = f"SELECT customer_id, {CUSTOMER_VALUES}, created_at, updated_at FROM {current('customers')}"

SCD2_INCREMENTAL_REFRESH = (
    f"SELECT {columns('orders')}, {_SCD2_COLUMNS_SQL} FROM {history('orders')}"
)

SCD2_WITHOUT_WATERMARK = f"SELECT product_id, site_code, on_hand, reorder_level, {_SCD2_COLUMNS_SQL} FROM {STOCK_HISTORY}"

SCD2_KEYLESS_CHAIN = f"""
SELECT version, customer_id, row_hash, effective_from, {EFFECTIVE_TO_TEXT}, is_current
FROM {history("customers", keyed=False)}
"""

_CHANGING_VERSIONS = f"""(
    SELECT customer_id, {CUSTOMER_VALUES}, is_deleted, effective_from, row_hash FROM {history("customers")}
    QUALIFY lag(({CUSTOMER_VALUES}, is_deleted)) OVER (PARTITION BY customer_id ORDER BY version)
            IS DISTINCT FROM ({CUSTOMER_VALUES}, is_deleted))"""

CUSTOMER_HISTORY_SQUASHED = f"""
SELECT customer_id, {CUSTOMER_VALUES}, is_deleted, effective_from, {EFFECTIVE_TO_TEXT}, is_current, version
FROM {build_scd2_history(_CHANGING_VERSIONS, "customer_id")}
"""

KEY_HISTORY_LOOKUP = f"""
WITH versions AS {history("customers")}
SELECT customer_id, {CUSTOMER_VALUES}, is_deleted, {_SCD2_COLUMNS_SQL} FROM versions
WHERE customer_id = (SELECT customer_id FROM versions GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
ORDER BY version
"""


def _reject_reason_sql(table: str) -> str:
    has_invalid_flag = (
        f"is_deleted IS NOT NULL AND {read_flag('is_deleted')} IS NULL"
        if table == "customers"
        else "false"
    )
    return f"""CASE WHEN updated_at IS NULL THEN 'null_watermark'
        WHEN {read_time("updated_at")} IS NULL THEN 'bad_watermark' WHEN {has_invalid_flag} THEN 'bad_delete_flag' END"""


def _counts(table: str) -> str:
    lacks_watermark = table == "stock"
    return f"""
    SELECT '{"ingested_at" if lacks_watermark else "updated_at"}' AS time_column,
           (SELECT count(*) FROM raw_{table}) AS landing_rows,
           (SELECT count({"NULL" if lacks_watermark else _reject_reason_sql(table)}) FROM raw_{table}) AS rejected_rows,
           count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
           count(*) FILTER (NOT is_current) AS historical_versions,
           count(*) FILTER (is_current AND {"true" if lacks_watermark else "NOT is_deleted"}) AS current_rows
    FROM {STOCK_HISTORY if lacks_watermark else history(table)}"""


SCD2_BUILD_ALL_TABLES = union_per_table(_counts, (*TABLES, "stock"))

HARD_DELETE_TOMBSTONES = f"""
SELECT customer_id, c.version + 1 AS version,
       greatest(TIMESTAMP '2025-07-01', c.effective_from + INTERVAL 1 SECOND) AS effective_from,
       c.effective_from AS previous_from, company_name, annual_revenue
FROM {current("customers")} c ANTI JOIN src_customers USING (customer_id)
"""

CUSTOMERS_ENRICH = f"""
SELECT customer_id, company_name, {unicode_upper("company_name")} AS company_name_upper, industry,
       revenue AS annual_revenue, employee_count, region, {unicode_upper("region[1]")} AS region_code,
       {tier("revenue")} AS revenue_tier,
       if(employee_count > 0, coalesce(revenue, 0)::DOUBLE / employee_count, 0) AS revenue_per_employee,
       source_system, ingested_at
FROM (SELECT *, {read_money("annual_revenue")} AS revenue FROM raw_customers)
"""

LANDING_COMPACT = f"""
SELECT order_id, {row_hash(SOURCE_COLUMNS["orders"])} AS row_hash,
       first(order_status ORDER BY {ascending_row_order("orders")}) AS order_status, count(*) AS copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_orders GROUP BY 1, 2
"""

LANDING_REJECTS = union_per_table(lambda table: f"""
    SELECT {key(table)} AS row_key, {_reject_reason_sql(table)} AS reason,
           if(reason = 'bad_delete_flag', {"is_deleted" if table == "customers" else "NULL"}, updated_at) AS bad_text,
           ingested_at, bool_and(reason IS NOT NULL) OVER (PARTITION BY {key(table)}) AS key_lost
    FROM raw_{table} QUALIFY reason IS NOT NULL""")

_MONEY = ("decimal(15,2)", read_money)
_TIME = ("timestamp_ntz", read_time)
_FLAG = ("boolean", read_flag)
_LANDED_AS_TEXT = {
    "customers": {
        "annual_revenue": _MONEY,
        "created_at": _TIME,
        "updated_at": _TIME,
        "is_deleted": _FLAG,
    },
    "orders": {
        "unit_price": _MONEY,
        "total_amount": _MONEY,
        "order_date": _TIME,
        "updated_at": _TIME,
    },
    "products": {
        "list_price": _MONEY,
        "cost_price": _MONEY,
        "in_stock": _FLAG,
        "updated_at": _TIME,
    },
}

LANDING_TYPE_CONFORMANCE = union_per_table(
    lambda table: " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, '{history_type}' AS history_type, count(*) AS landing_rows,
            count(*) FILTER ({name} IS NULL) AS null_values, count({name}) FILTER ({parse(name)} IS NULL) AS bad_values
            FROM raw_{table}"""
        for name, (history_type, parse) in _LANDED_AS_TEXT[table].items()
    )
)

ROW_HASH_COLLISIONS = union_per_table(lambda table: f"""
    SELECT {key(table)} AS row_key, {row_hash(SOURCE_COLUMNS[table])} AS row_hash,
           count(DISTINCT ({columns(table)})) AS variants, count(*) AS landing_rows
    FROM raw_{table} GROUP BY 1, 2 HAVING variants > 1""")

_WITHOUT_FAULTY_LOADS = (
    "(FROM raw_customers WHERE ingested_at::DATE IS DISTINCT FROM DATE '2025-06-05')"
)

BAD_LOAD_ROLLBACK = f"""
SELECT customer_id, old_version, effective_from, version IS NULL AS withdrawn, version, {EFFECTIVE_TO_TEXT}, is_current,
       customer_id IN (SELECT customer_id FROM {current("customers", _WITHOUT_FAULTY_LOADS)}) AS live_after
FROM (SELECT customer_id, row_hash, version AS old_version, effective_from FROM {history("customers")})
LEFT JOIN {history("customers", _WITHOUT_FAULTY_LOADS)} USING (customer_id, row_hash, effective_from)
"""

REPLICA_ENRICHMENT_CYCLE = f"""
WITH landed AS (
    SELECT customer_id, {CUSTOMER_VALUES}, source_system, ingested_at FROM raw_customers
    UNION ALL
    SELECT customer_id, {CUSTOMER_VALUES}, 'SOURCE_DW', TIMESTAMP '2025-07-01' FROM {rows_after_watermark("customers")})
SELECT *, concat_ws(',', if(ingested_at IS NULL, 'ingested_at', NULL),
                    if(source_system IS DISTINCT FROM 'SOURCE_DW', 'source_system', NULL)) AS broken_rules
FROM ({CUSTOMERS_ENRICH.replace("raw_customers", "landed")})
"""
