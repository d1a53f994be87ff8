"""DuckDB reference queries for the history analyses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from tidemark.sales.shared_sql import (
    CUSTOMER_VALUES,
    STOCK_HISTORY,
    current,
    history,
    tier,
)

_CUSTOMERS = history("customers")
_VALUE_NAMES = CUSTOMER_VALUES.split(", ")


def _valid_at(alias: str, timestamp_expr: str) -> str:
    return f"{alias}.effective_from <= {timestamp_expr} AND {timestamp_expr} < {alias}.effective_to"


def _tier_sql(alias: str) -> str:
    return f"""CASE WHEN {alias}.version IS NULL THEN 'UNKNOWN' WHEN {alias}.is_deleted THEN 'DELETED'
        ELSE {tier(alias + ".annual_revenue")} END"""


def _value_runs_sql(table: str, key: str, column: str) -> str:
    return f"""(
    SELECT {key}, step_no, {column}, min(version) AS first_version, count(*) AS versions,
           min(effective_from) AS valid_from
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {key} ORDER BY version) AS step_no
          FROM (SELECT *, version = 1
                       OR {column} IS DISTINCT FROM lag({column}) OVER (PARTITION BY {key} ORDER BY version) AS starts
                FROM {history(table)}))
    GROUP BY ALL)"""


CUSTOMERS_AS_OF_MONTHS = f"""
SELECT as_of, customer_id, version, {CUSTOMER_VALUES}
FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) months(as_of)
JOIN {_CUSTOMERS} c ON {_valid_at("c", "as_of")} WHERE NOT is_deleted
"""

DAILY_LIVE_CUSTOMERS = f"""
SELECT midnight::DATE AS as_of_date, region, count(*) AS customers, coalesce(sum(annual_revenue), 0) AS total_revenue
FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) days(midnight)
JOIN {_CUSTOMERS} c ON {_valid_at("c", "midnight")} WHERE NOT is_deleted GROUP BY ALL
"""

ORDERS_WITH_CUSTOMER_VERSION = f"""
SELECT order_id, o.customer_id, order_date, total_amount, c.version AS customer_version, industry, region,
       c.is_deleted AS customer_deleted
FROM {current("orders")} o LEFT JOIN {_CUSTOMERS} c ON o.customer_id = c.customer_id AND {_valid_at("c", "order_date")}
"""

REVENUE_BY_TIER_THEN_AND_NOW = f"""
WITH versions AS {_CUSTOMERS}
SELECT {_tier_sql("past")} AS tier_then, {_tier_sql("today")} AS tier_now, count(*) AS orders,
       count(DISTINCT o.customer_id) AS customers, coalesce(sum(total_amount), 0) AS amount
FROM {current("orders")} o
LEFT JOIN versions past ON o.customer_id = past.customer_id AND {_valid_at("past", "order_date")}
LEFT JOIN (FROM versions WHERE is_current) today ON o.customer_id = today.customer_id
GROUP BY ALL
"""

PRODUCT_MARGIN_AS_OF = f"""
WITH matched AS (
    SELECT order_date, category, total_amount, quantity::DECIMAL(20, 0) * cost_price AS order_cost,
           total_amount + order_cost IS NOT NULL AS costed
    FROM {current("orders")} o
    LEFT JOIN {history("products")} p ON nullif(o.product_name, '') = p.product_name AND {_valid_at("p", "order_date")}
    WHERE order_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY product_id) = 1)
SELECT date_trunc('month', order_date)::DATE AS order_month, category, count(*) AS orders,
       count(*) FILTER (costed) AS costed_orders, coalesce(sum(total_amount) FILTER (costed), 0) AS revenue,
       coalesce(sum(order_cost) FILTER (costed), 0) AS cost, revenue - cost AS margin
FROM matched GROUP BY 1, 2
"""

STOCK_VALUE_INTERVALS = f"""
SELECT product_id, site_code, s.version AS stock_version, p.version AS product_version,
       greatest(s.effective_from, p.effective_from) AS valid_from,
       if(s.is_current AND p.is_current, NULL, least(s.effective_to, p.effective_to)) AS valid_until,
       on_hand, cost_price, (on_hand::DECIMAL(20, 0) * cost_price)::DECIMAL(38, 2) AS stock_value
FROM {STOCK_HISTORY} s JOIN {history("products")} p USING (product_id)
WHERE valid_from < least(s.effective_to, p.effective_to)
"""

CUSTOMER_COLUMN_CHANGES = f"WITH versions AS {_CUSTOMERS} " + " UNION ALL ".join(
    f"""SELECT a.customer_id, a.version, '{name}' AS column_name, a.effective_from AS changed_at,
        b.{name}::VARCHAR AS old_value, a.{name}::VARCHAR AS new_value
        FROM versions a JOIN versions b ON a.customer_id = b.customer_id AND a.version = b.version + 1
        WHERE a.{name} IS DISTINCT FROM b.{name}"""
    for name in [*_VALUE_NAMES, "is_deleted"]
)

NET_CHANGES_BETWEEN = f"""
WITH live AS (FROM {_CUSTOMERS} WHERE NOT is_deleted)
SELECT customer_id,
       CASE WHEN b.version IS NULL THEN 'insert' WHEN a.version IS NULL THEN 'delete' ELSE 'update' END AS operation,
       {", ".join(f"if(a.version IS NULL, b.{name}, a.{name}) AS {name}" for name in _VALUE_NAMES)}
FROM (FROM live WHERE {_valid_at("live", "TIMESTAMP '2025-03-01'")}) b
FULL JOIN (FROM live WHERE {_valid_at("live", "TIMESTAMP '2025-06-01'")}) a USING (customer_id)
WHERE operation != 'update' OR {" OR ".join(f"(a.{name} IS DISTINCT FROM b.{name})" for name in _VALUE_NAMES)}
"""

MULTI_VERSION_KEYS = f"""
SELECT customer_id, count(*) AS versions, min(effective_from) AS first_from, max(effective_from) AS last_from,
       first(industry ORDER BY version) AS first_industry, last(industry ORDER BY version) AS last_industry,
       first(annual_revenue ORDER BY version) AS first_revenue, last(annual_revenue ORDER BY version) AS last_revenue,
       count(DISTINCT created_at) > 1 AS id_reused
FROM {_CUSTOMERS} GROUP BY 1 HAVING count(*) > 1
"""

INDUSTRY_VALUE_PATH = f"""
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY step_no) AS valid_until
FROM {_value_runs_sql("customers", "customer_id", "industry")}
"""

ORDER_STATUS_TRANSITIONS = f"""
WITH stays AS {_value_runs_sql("orders", "order_id", "order_status")}
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       sum(wait) / 1e6 / count(*) AS mean_wait_seconds, max(wait) / 1e6 AS max_wait_seconds
FROM (SELECT a.order_id, a.order_status AS from_status, b.order_status AS to_status,
             epoch_us(b.valid_from) - epoch_us(a.valid_from) AS wait
      FROM stays a JOIN stays b ON a.order_id = b.order_id AND a.step_no + 1 = b.step_no)
GROUP BY ALL
"""

SOFT_DELETE_REPORT = f"""
WITH versions AS {_CUSTOMERS}
SELECT d.customer_id, d.version, d.effective_from AS deleted_at, b.company_name AS last_live_name,
       (SELECT min(effective_from) FROM versions v
        WHERE v.customer_id = d.customer_id AND v.version > d.version AND NOT v.is_deleted) AS restored_at,
       d.customer_id IN (SELECT customer_id FROM versions WHERE is_current AND NOT is_deleted) AS in_current
FROM versions d LEFT JOIN versions b ON d.customer_id = b.customer_id AND d.version = b.version + 1
WHERE d.is_deleted AND b.is_deleted IS NOT TRUE
"""

BULK_INSERT_REPORT = f"""
SELECT inserted_at, count(DISTINCT customer_id) AS customers, count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (is_current AND version = 1) AS never_changed,
       count(*) FILTER (is_current AND NOT is_deleted) AS still_live
FROM (SELECT *, first(effective_from) OVER (PARTITION BY customer_id ORDER BY version) AS inserted_at FROM {_CUSTOMERS})
GROUP BY 1 HAVING customers >= 3
"""

SNAPSHOT_DIFF = """
WITH states AS (
    SELECT *, dense_rank() OVER (ORDER BY ingested_at) AS load_no FROM raw_stock
    QUALIFY row_number() OVER (PARTITION BY ingested_at, product_id, site_code
                               ORDER BY on_hand DESC NULLS LAST, reorder_level DESC NULLS LAST) = 1)
SELECT loads.ingested_at, product_id, site_code,
       CASE WHEN b.ingested_at IS NULL THEN 'insert' WHEN a.ingested_at IS NULL THEN 'delete' ELSE 'update' END
       AS operation,
       b.on_hand AS old_on_hand, a.on_hand AS new_on_hand,
       b.reorder_level AS old_reorder_level, a.reorder_level AS new_reorder_level
FROM states a FULL JOIN (SELECT * REPLACE (load_no + 1 AS load_no) FROM states) b USING (load_no, product_id, site_code)
JOIN (SELECT DISTINCT load_no, ingested_at FROM states) loads USING (load_no)
WHERE operation != 'update' OR (a.on_hand IS DISTINCT FROM b.on_hand)
   OR (a.reorder_level IS DISTINCT FROM b.reorder_level)
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT customer_id, translate(trim(company_name, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS name
    FROM {_CUSTOMERS} WHERE trim(company_name, ' ') != ''),
spokes AS (SELECT DISTINCT customer_id AS one, min(customer_id) OVER (PARTITION BY name) AS other FROM names),
links AS (FROM spokes UNION SELECT other, one FROM spokes),
reach(origin, customer_id) AS (
    SELECT one, one FROM spokes GROUP BY one HAVING min(other) = one
    UNION SELECT origin, other FROM reach JOIN links ON customer_id = one)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reach GROUP BY customer_id QUALIFY group_size > 1
"""
