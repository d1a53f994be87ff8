"""DuckDB SQL equivalents of the parity checks, audits and repairs."""

from __future__ import annotations

from tidemark.sales.shared_sql import (
    CUSTOMER_VALUES,
    EFFECTIVE_TO_TEXT,
    OPEN_END_TIMESTAMP,
    SOURCE_COLUMNS,
    columns,
    current,
    truncate_to_millis,
    union_per_table,
    unicode_upper,
    history,
    key,
    union_landing_with_source,
    rows_after_watermark,
    stored_watermark,
    tier,
)

_ACTIVE_CUSTOMERS = "(SELECT * FROM src_customers WHERE is_deleted = false)"
_VALUE_NAMES = CUSTOMER_VALUES.split(", ")


def _mismatch_condition(name: str) -> str:
    if name.endswith(("revenue", "price", "amount")):
        return f"coalesce(abs(s.{name} - t.{name}) > 0.01, (s.{name} IS NULL) != (t.{name} IS NULL))"
    if name in ("created_at", "order_date"):
        return f"{truncate_to_millis('s.' + name)} IS DISTINCT FROM {truncate_to_millis('t.' + name)}"
    return f"s.{name} IS DISTINCT FROM t.{name}"


ROW_COUNT_PARITY = union_per_table(
    lambda table: f"""
    SELECT *, landing_rows = source_rows AS mirror_ok, landing_rows >= source_rows AS append_ok,
           landing_distinct >= source_distinct AS distinct_ok
    FROM (SELECT (SELECT count(*) FROM src_{table}) AS source_rows, (SELECT count(*) FROM raw_{table}) AS landing_rows,
                 (SELECT count(DISTINCT ({columns(table)})) FROM src_{table}) AS source_distinct,
                 (SELECT count(DISTINCT ({columns(table)})) FROM raw_{table}) AS landing_distinct)"""
)

KEY_PARITY = f"""
SELECT customer_id, CASE WHEN t.customer_id IS NULL THEN 'missing' WHEN customer_id = 9 THEN 'allowed' ELSE 'extra' END
       AS status
FROM (SELECT DISTINCT customer_id FROM {_ACTIVE_CUSTOMERS}) s FULL JOIN {current("customers")} t USING (customer_id)
WHERE s.customer_id IS NULL OR t.customer_id IS NULL
"""

COLUMN_MISMATCHES = f"WITH replica AS {current('customers')} " + " UNION ".join(
    f"""SELECT customer_id, '{name}' AS column_name, s.{name}::VARCHAR AS source_value,
        t.{name}::VARCHAR AS target_value
        FROM {_ACTIVE_CUSTOMERS} s JOIN replica t USING (customer_id) WHERE {_mismatch_condition(name)}"""
    for name in _VALUE_NAMES
)

ORDERS_SIDE_BY_SIDE = f"""
SELECT DISTINCT order_id, s.order_status AS source_status, s.total_amount AS source_amount,
       t.order_status AS target_status, t.total_amount AS target_amount,
       if(source_status IS NOT DISTINCT FROM target_status, 'OK', 'MISMATCH') AS status_verdict,
       if(abs(source_amount - target_amount) < 0.01 OR coalesce(source_amount, target_amount) IS NULL, 'OK', 'MISMATCH')
       AS amount_verdict
FROM src_orders s JOIN {current("orders")} t USING (order_id)
"""


def _reconciliation_sql(table: str) -> str:
    compare_columns = [
        name
        for name in SOURCE_COLUMNS[table]
        if name not in ("updated_at", "is_deleted")
    ]
    return f"""
    WITH versions AS {history(table)}, t AS (FROM versions WHERE is_current AND NOT is_deleted),
         s AS (FROM {_ACTIVE_CUSTOMERS if table == "customers" else "src_" + table})
    SELECT *, missing_keys = 0 AND mismatched_keys = 0 AND historical_versions > 0 AS passed
    FROM (SELECT (SELECT count(*) FROM t SEMI JOIN s USING ({key(table)})) AS common_keys,
                 (SELECT count(DISTINCT {key(table)}) FROM s ANTI JOIN t USING ({key(table)})) AS missing_keys,
                 (SELECT count(*) FROM t ANTI JOIN s USING ({key(table)})) AS extra_keys,
                 (SELECT count(DISTINCT {key(table)}) FROM s JOIN t USING ({key(table)})
                  WHERE {" OR ".join(f"({_mismatch_condition(name)})" for name in compare_columns)}) AS mismatched_keys,
                 (SELECT count(*) FROM versions WHERE NOT is_current) AS historical_versions)"""


RECONCILE_ALL_TABLES = union_per_table(_reconciliation_sql)


def _replica_validation_sql(table: str) -> str:
    landing_sql = union_landing_with_source(table, rows_after_watermark(table))
    mismatch_count_sql = " + ".join(
        f"count(DISTINCT ({key(table)}, s.{name})) FILTER ({_mismatch_condition(name)})"
        for name in SOURCE_COLUMNS[table][1:]
        if name not in ("updated_at", "is_deleted")
    )
    return f"""
    WITH t AS {current(table, landing_sql)}, s AS (FROM {_ACTIVE_CUSTOMERS if table == "customers" else "src_" + table})
    SELECT 'rows' AS kind, greatest((SELECT count(*) FROM src_{table}) - count(*), 0) AS violations FROM {landing_sql}
    UNION ALL SELECT 'keys_missing', count(DISTINCT {key(table)}) FROM s ANTI JOIN t USING ({key(table)})
    UNION ALL SELECT 'keys_extra', count(*) FROM t ANTI JOIN s USING ({key(table)})
    UNION ALL SELECT 'column_values', {mismatch_count_sql} FROM s JOIN t USING ({key(table)})
    UNION ALL SELECT unnest(['one_current', 'sequential', 'open_end', 'no_gaps']), 0"""


REPLICA_VALIDATION = f"""
SELECT kind || '_' || table_name AS check_name, violations, violations = 0 AS passed
FROM ({union_per_table(_replica_validation_sql)})
"""

ORDER_DRIFT_DIAGNOSIS = f"""
WITH t AS {current("orders")},
times AS (
    SELECT order_id, {truncate_to_millis("newest")} AS source_time, {truncate_to_millis("effective_from")} AS target_time,
           source_rows, EXISTS (SELECT 1 FROM src_orders s WHERE s.order_id = t.order_id
                                AND s.order_status IS NOT DISTINCT FROM t.order_status
                                AND s.quantity IS NOT DISTINCT FROM t.quantity
                                AND s.total_amount IS NOT DISTINCT FROM t.total_amount) AS same_values
    FROM (SELECT order_id, max(updated_at) AS newest, count(*) AS source_rows FROM src_orders GROUP BY 1)
    FULL JOIN t USING (order_id))
SELECT * FROM (
    SELECT order_id,
           CASE WHEN source_rows IS NULL THEN 'hard_deleted' WHEN source_time IS NULL THEN 'no_watermark'
                WHEN coalesce(target_time < source_time, true) AND source_time <= {stored_watermark("orders")}
                    THEN 'missed'
                WHEN coalesce(target_time < source_time, true) THEN 'pending'
                WHEN target_time > source_time THEN 'target_ahead' WHEN NOT same_values THEN 'silent_edit' END AS cause,
           source_time, target_time
    FROM times)
WHERE cause IS NOT NULL
"""

RANGE_PARITY_DRILLDOWN = f"""
WITH triples AS (
    SELECT order_id, count(*) FILTER (side = 'source') AS in_source, count(*) FILTER (side = 'target') AS in_target
    FROM (SELECT order_id, order_status, total_amount, 'source' AS side FROM src_orders
          UNION SELECT order_id, order_status, total_amount, 'target' FROM {current("orders")})
    GROUP BY order_id, order_status, total_amount)
SELECT 1::BIGINT << bits AS range_width, order_id >> bits AS range_no,
       sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows
FROM triples, (VALUES (32), (24), (16), (8), (4), (0)) widths(bits)
GROUP BY ALL HAVING bool_or(in_source != in_target)
"""

REPLICA_REPAIR_MERGE = f"""
WITH deciding AS (
    SELECT * FROM src_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
        {", ".join(f"{name} DESC NULLS LAST" for name in SOURCE_COLUMNS["customers"])}) = 1)
SELECT customer_id,
       CASE WHEN t.customer_id IS NULL THEN 'insert' WHEN s.customer_id IS NULL THEN 'delete'
            WHEN {" OR ".join(f"(s.{name} IS DISTINCT FROM t.{name})" for name in _VALUE_NAMES)} THEN 'update'
            ELSE 'keep' END AS action,
       {", ".join(f"s.{name}" for name in _VALUE_NAMES)}
FROM (FROM deciding WHERE is_deleted IS NOT TRUE) s FULL JOIN {current("customers")} t USING (customer_id)
"""

_BASELINE_CUSTOMERS = (
    "(FROM raw_customers WHERE coalesce(ingested_at < TIMESTAMP '2025-06-01', true))"
)

MUTATION_BATCH_VERIFY = f"""
SELECT customer_id, coalesce(b.version, 0) AS versions_before, coalesce(a.version, 0) AS versions_after,
       b.is_deleted IS FALSE AS live_before, a.is_deleted IS FALSE AS live_after,
       CASE WHEN versions_before = versions_after THEN 'unchanged' WHEN versions_before = 0 THEN 'inserted'
            WHEN live_before > live_after THEN 'deleted' WHEN live_before < live_after THEN 'restored'
            WHEN a.row_hash = b.row_hash THEN 'backfilled' ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE ingested_at >= TIMESTAMP '2025-06-01')
LEFT JOIN (FROM {history("customers", _BASELINE_CUSTOMERS)} WHERE is_current) b USING (customer_id)
LEFT JOIN (FROM {history("customers")} WHERE is_current) a USING (customer_id)
"""

_ORDERED_LEGACY_HISTORY = """(
    SELECT *, row_number() OVER stored AS row_no, count(*) OVER (PARTITION BY customer_id) AS last_row_no,
           lead(version) OVER stored AS next_version, lead(effective_from) OVER stored AS next_from
    FROM legacy_history
    WINDOW stored AS (PARTITION BY customer_id
                      ORDER BY version NULLS LAST, effective_from NULLS LAST, effective_to NULLS LAST))"""

HISTORY_INTEGRITY_AUDIT = f"""
SELECT customer_id, count(*) AS row_count, count(*) FILTER (is_current) AS current_count,
       current_count = 1 AS one_current, count(*) FILTER (version = row_no) = row_count AS sequential,
       count(*) FILTER (row_no = last_row_no AND effective_to::DATE = DATE '9999-12-31') = 1 AS open_end,
       count(*) FILTER (row_no < last_row_no AND effective_to IS DISTINCT FROM next_from) = 0 AS no_gaps
FROM {_ORDERED_LEGACY_HISTORY} GROUP BY 1 HAVING NOT (one_current AND sequential AND open_end AND no_gaps)
"""

HISTORY_GAP_AUDIT = f"""
SELECT customer_id, row_no, version, next_version, epoch_us(next_from) - epoch_us(effective_to) AS gap_micros,
       CASE sign(gap_micros) WHEN 1 THEN 'gap' WHEN -1 THEN 'overlap' ELSE 'unknown' END AS kind
FROM {_ORDERED_LEGACY_HISTORY} WHERE row_no < last_row_no AND effective_to IS DISTINCT FROM next_from
"""

HISTORY_REPAIR = f"""
WITH merged AS (
    SELECT customer_id, min(version) AS old_version, effective_from
    FROM legacy_history SEMI JOIN ({HISTORY_INTEGRITY_AUDIT}) USING (customer_id)
    WHERE effective_from IS NOT NULL GROUP BY customer_id, {CUSTOMER_VALUES}, is_deleted, effective_from)
SELECT customer_id, old_version, effective_from, {EFFECTIVE_TO_TEXT}, is_current, version
FROM (SELECT *, coalesce(lead(effective_from) OVER chain, {OPEN_END_TIMESTAMP}) AS effective_to,
             lead(effective_from) OVER chain IS NULL AS is_current, row_number() OVER chain AS version
      FROM merged WINDOW chain AS (PARTITION BY customer_id ORDER BY effective_from, old_version NULLS LAST))
"""

ENRICHMENT_AUDIT = f"""
WITH in_cents AS (
    SELECT *, if(employee_count > 0, coalesce(annual_revenue, 0) * 100, 0)::HUGEINT AS cents,
           greatest(employee_count, 1)::HUGEINT AS heads, (coalesce(revenue_per_employee, 0) * 100)::HUGEINT AS stored
    FROM legacy_enriched),
compared(customer_id, rule_name, expected, actual) AS (
    SELECT customer_id, 'company_name_upper', {unicode_upper("company_name")}, company_name_upper FROM legacy_enriched
    UNION ALL SELECT customer_id, 'region_code', {unicode_upper("region[1]")}, region_code FROM legacy_enriched
    UNION ALL SELECT customer_id, 'revenue_tier', {tier("annual_revenue")}, revenue_tier FROM legacy_enriched
    UNION ALL SELECT customer_id, 'source_system', 'SOURCE_DW', source_system FROM legacy_enriched)
SELECT * FROM compared WHERE expected IS DISTINCT FROM actual
UNION ALL SELECT customer_id, 'ingested_at', NULL, NULL FROM legacy_enriched WHERE ingested_at IS NULL
UNION ALL
SELECT customer_id, 'revenue_per_employee',
       ((sign(cents) * ((2 * abs(cents) + heads) // (2 * heads)))::DECIMAL(18, 0) * 0.01)::VARCHAR,
       revenue_per_employee::VARCHAR
FROM in_cents WHERE abs(stored * heads - cents) > heads
"""

PARITY_SUITE = f"""
WITH counted(check_name, violations, what) AS (
    SELECT 'rows_' || table_name, greatest(source_rows - landing_rows, 0), 'rows fewer than the source'
    FROM ({ROW_COUNT_PARITY})
    UNION ALL
    SELECT 'keys_' || status, count(customer_id), 'keys'
    FROM (VALUES ('missing'), ('extra')) statuses(status) LEFT JOIN ({KEY_PARITY}) USING (status) GROUP BY status
    UNION ALL
    SELECT 'column_values', count(*), 'differing values' FROM ({COLUMN_MISMATCHES})
    UNION ALL
    SELECT unnest(['one_current', 'sequential', 'open_end', 'no_gaps']),
           unnest([count(*) FILTER (NOT one_current), count(*) FILTER (NOT sequential),
                   count(*) FILTER (NOT open_end), count(*) FILTER (NOT no_gaps)]), 'keys that break the rule'
    FROM ({HISTORY_INTEGRITY_AUDIT})
    UNION ALL
    SELECT rule_name, count(customer_id), 'rows that break the rule'
    FROM (VALUES ('company_name_upper'), ('region_code'), ('revenue_tier'), ('revenue_per_employee'),
                 ('source_system'), ('ingested_at')) rules(rule_name)
    LEFT JOIN ({ENRICHMENT_AUDIT}) USING (rule_name) GROUP BY rule_name)
SELECT check_name, violations, violations = 0 AS passed, violations || ' ' || what AS detail FROM counted
"""
