"""DuckDB SQL equivalents of the exact (non-approximate) monitoring reports."""

from __future__ import annotations

from tidemark.sales.shared_sql import (
    SOURCE_COLUMNS,
    union_per_table,
    history,
    key,
    read_time,
    row_hash,
)

REPLICATION_LAG_DAILY = union_per_table(lambda table: f"""
    SELECT arrived_at::DATE AS landed_on, count(*) AS changes, count(*) FILTER (lag > 300000000) AS over_target,
           count(*) FILTER (lag < 0) AS negative_lags, sum(lag) / 1e6 / count(*) AS mean_lag_seconds,
           max(lag) / 1e6 AS max_lag_seconds
    FROM (SELECT {read_time("updated_at")} AS changed_at, min(ingested_at) AS arrived_at,
                 epoch_us(arrived_at) - epoch_us(changed_at) AS lag
          FROM raw_{table} GROUP BY {key(table)}, changed_at)
    WHERE lag IS NOT NULL GROUP BY 1""")

OVERLAP_WINDOW_ADVICE = union_per_table(lambda table: f"""
    SELECT overlap_minutes, count(*) FILTER (changed_at <= watermark - to_minutes(overlap_minutes)) AS missed,
           count(changed_at) AS changes, count(*) FILTER (changed_at <= watermark) AS behind_watermark
    FROM (SELECT unnest([5, 60, 1440, 10080, 43200])::BIGINT AS overlap_minutes)
    LEFT JOIN (
        SELECT changed_at, max(changed_at) FILTER (changed_at <= arrived_at) OVER (
                   ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS watermark
        FROM (SELECT {key(table)}, {read_time("updated_at")} AS changed_at, min(ingested_at) AS arrived_at
              FROM raw_{table} GROUP BY ALL)
        WHERE changed_at IS NOT NULL AND arrived_at IS NOT NULL) ON true
    GROUP BY 1""")

INGEST_STALLS = union_per_table(lambda table: f"""
    SELECT paused_at, resumed_at, count(*) AS waiting_changes, min(changed_at) AS oldest_waiting
    FROM (SELECT ingested_at AS paused_at, lead(ingested_at) OVER (ORDER BY ingested_at) AS resumed_at
          FROM (SELECT DISTINCT ingested_at FROM raw_{table} WHERE ingested_at IS NOT NULL)
          QUALIFY resumed_at > paused_at + INTERVAL 60 MINUTE)
    JOIN (SELECT DISTINCT {key(table)}, {read_time("updated_at")} AS changed_at FROM raw_{table})
      ON changed_at > paused_at AND changed_at < resumed_at - INTERVAL 10 MINUTE
    GROUP BY 1, 2""")

LATE_ARRIVALS = f"""
WITH arrivals AS (
    SELECT customer_id, {row_hash(SOURCE_COLUMNS["customers"])} AS row_hash, min(ingested_at) AS arrived_at
    FROM raw_customers WHERE ingested_at IS NOT NULL GROUP BY 1, 2),
versions AS (FROM {history("customers")} JOIN arrivals USING (customer_id, row_hash))
SELECT v.customer_id, v.version, v.effective_from, v.arrived_at, min(later.arrived_at) AS overtaken_at
FROM versions v JOIN versions later ON v.customer_id = later.customer_id AND later.effective_from > v.effective_from
GROUP BY ALL HAVING overtaken_at < v.arrived_at
"""

RESTATED_BY_LATE_ROWS = f"""
WITH happened AS (FROM {history("orders")} WHERE effective_from <= TIMESTAMP '2025-04-10'),
landed AS (SELECT order_id, {row_hash(SOURCE_COLUMNS["orders"])} AS row_hash FROM raw_orders
           WHERE ingested_at IS NULL OR ingested_at <= TIMESTAMP '2025-04-10')
SELECT order_id, k.effective_from AS known_from, k.order_status AS known_status, k.total_amount AS known_amount,
       t.effective_from AS true_from, t.order_status AS true_status, t.total_amount AS true_amount
FROM (FROM happened QUALIFY version = max(version) OVER (PARTITION BY order_id)) t
LEFT JOIN (FROM happened SEMI JOIN landed USING (order_id, row_hash)
           QUALIFY version = max(version) OVER (PARTITION BY order_id)) k USING (order_id)
WHERE t.version IS DISTINCT FROM k.version
"""

ORDERS_AHEAD_OF_CUSTOMERS = """
SELECT order_id, o.customer_id, if(c.customer_id IS NULL, 'orphan', 'early') AS kind, order_landed, customer_landed
FROM (SELECT order_id, customer_id, min(ingested_at) AS order_landed FROM raw_orders
      WHERE customer_id IS NOT NULL GROUP BY ALL) o
LEFT JOIN (SELECT customer_id, min(ingested_at) AS customer_landed FROM raw_customers GROUP BY ALL) c
  ON o.customer_id = c.customer_id
WHERE c.customer_id IS NULL OR order_landed < customer_landed
"""
