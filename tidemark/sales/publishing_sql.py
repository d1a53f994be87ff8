"""DuckDB SQL equivalent of the customer overview queried from the published tables."""

from __future__ import annotations

from tidemark.sales.shared_sql import current, history


def _customer_overview_sql(stage: int, ingestion_filter: str) -> str:
    customers_sql, orders_sql = (
        f"(FROM raw_{table} WHERE {ingestion_filter})"
        for table in ("customers", "orders")
    )
    return f"""
    SELECT {stage} AS stage, customer_id, versions, landing_rows, live.version IS NOT NULL AS is_live, company_name,
           annual_revenue, coalesce(orders, 0) AS orders, coalesce(amount, 0)::DECIMAL(38, 2) AS amount
    FROM (SELECT customer_id, count(*) AS versions FROM {history("customers", customers_sql)} GROUP BY 1)
    JOIN (SELECT customer_id, count(*) AS landing_rows FROM {customers_sql} GROUP BY 1) USING (customer_id)
    LEFT JOIN (SELECT customer_id, count(*) AS orders, sum(total_amount) AS amount
               FROM {current("orders", orders_sql)} GROUP BY 1) USING (customer_id)
    LEFT JOIN {current("customers", customers_sql)} AS live USING (customer_id)"""


PUBLISH_REPLICA_TABLES = f"""
{_customer_overview_sql(1, "ingested_at IS NULL OR ingested_at < '2025-06-01'")} UNION ALL {_customer_overview_sql(2, "true")}
"""
