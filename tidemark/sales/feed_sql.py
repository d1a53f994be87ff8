"""DuckDB SQL queries that compute the expected results of the feed jobs."""

from __future__ import annotations

from tidemark.sales.loading_sql import LANDING_TYPE
from tidemark.sales.shared_sql import read_flag, read_money, read_time


def payload_field(name: str) -> str:
    """Return SQL that extracts a JSON payload field as a string."""
    return f"json_extract_string(record, '/{name}')"


def read_integer(expr: str, sql_type: str) -> str:
    """Return SQL that casts a string expression to the given integer type, or to NULL if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN TRY_CAST({expr} AS {sql_type}) END"


_NUMBER_PATTERN = r"' *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *'"
_SCALED = f"round({read_money('text', 'DECIMAL(38, 12)')} * CAST(10 ** numeric_scale AS BIGINT))::HUGEINT"
_DIGITS = f"lpad(abs({_SCALED})::VARCHAR, greatest(length(abs({_SCALED})::VARCHAR), numeric_scale + 1)::INT, '0')"

# The field cast to its landing type and back to a string; NULL if the value is invalid for the column.
_TYPED_TEXT = rf"""CASE
    WHEN landing_type = 'smallint' THEN ({read_integer("text", "SMALLINT")})::VARCHAR
    WHEN landing_type = 'int' THEN ({read_integer("text", "INT")})::VARCHAR
    WHEN landing_type = 'bigint' THEN ({read_integer("text", "BIGINT")})::VARCHAR
    WHEN landing_type IN ('float', 'double') THEN if(regexp_full_match(text, {_NUMBER_PATTERN}), text, NULL)
    WHEN landing_type = 'boolean' THEN ({read_flag("text")})::VARCHAR
    WHEN landing_type = 'timestamp_ntz' THEN ({read_time("text")})::VARCHAR
    WHEN landing_type = 'date'
        THEN if(regexp_full_match(text, ' *\d{{4}}-\d\d-\d\d *'), TRY_CAST(text AS DATE)::VARCHAR, NULL)
    WHEN landing_type = 'timestamp'
        THEN ({read_time(r"regexp_extract(text, '^(.*:\d\d:\d\d[.\d]*)[+-]\d\d:\d\d *$', 1)")})::VARCHAR
    WHEN landing_type LIKE 'decimal%' THEN CASE WHEN length(abs({_SCALED})::VARCHAR) <= numeric_precision
        THEN if({_SCALED} < 0, '-', '')
             || if(numeric_scale = 0, {_DIGITS},
                   left({_DIGITS}, -numeric_scale) || '.' || right({_DIGITS}, numeric_scale))
        END
    ELSE if(length(text) > character_maximum_length, NULL, text) END"""


def checked_feed(catalog: str = "source_catalog", schemas: str = "sales") -> str:
    """Build CTEs for catalog columns, deduplicated records, one row per record and column, and validation results."""
    return f"""
listed AS (
    SELECT *, {LANDING_TYPE} AS landing_type,
           row_number() OVER (PARTITION BY table_schema, table_name
                              ORDER BY ordinal_position NULLS LAST, column_name) AS place
    FROM {catalog} WHERE table_schema LIKE '{schemas}' AND table_type = 'BASE TABLE' AND column_name IS NOT NULL),
records AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS record
    FROM (SELECT DISTINCT * FROM extract_feed)),
cells AS MATERIALIZED (
    SELECT *, {_TYPED_TEXT} AS typed_text
    FROM (SELECT record_id, listed.*, record IS NOT NULL AS well_formed,
                 json_extract_string(record, '/' || column_name) AS text
          FROM records JOIN listed ON source_schema = table_schema AND source_table = table_name)),
findings AS (
    SELECT record_id, bool_or(place = 1 AND text IS NULL) AS keyless,
           arg_min(column_name, place) FILTER (typed_text IS NULL AND (text IS NOT NULL OR place = 1)) AS offender,
           max(typed_text) FILTER (place = 1) AS row_key,
           max({read_time("text")}) FILTER (column_name = 'updated_at') AS updated_at
    FROM cells GROUP BY 1),
checked AS (
    SELECT *, CASE WHEN keyless IS NULL THEN 'unknown_table' WHEN record IS NULL THEN 'malformed'
                   WHEN keyless THEN 'missing_key' WHEN offender IS NOT NULL THEN 'bad_value' END AS reason
    FROM records LEFT JOIN findings USING (record_id))"""


CHECKED_FEED = checked_feed()
IS_SOURCE_COLUMN = """lower(column_name)
    NOT IN ('source_system', 'source_table', 'source_schema', 'replication_mode', 'ingested_at')"""

FEED_QUARANTINE = f"""
WITH {CHECKED_FEED}
SELECT record_id, source_schema, source_table, reason,
       if(reason IN ('missing_key', 'bad_value'), offender, NULL) AS column_name, payload
FROM checked WHERE reason IS NOT NULL
"""

FEED_DECODE_ORDERS = f"""
WITH {CHECKED_FEED}
SELECT record_id, {read_integer(payload_field("order_id"), "BIGINT")} AS order_id,
       {read_integer(payload_field("customer_id"), "BIGINT")} AS customer_id, {payload_field("product_name")} AS product_name,
       {read_integer(payload_field("quantity"), "INT")} AS quantity, {read_money(payload_field("unit_price"))} AS unit_price,
       {read_money(payload_field("total_amount"))} AS total_amount, {payload_field("order_status")} AS order_status,
       {read_time(payload_field("order_date"))} AS order_date, {read_time(payload_field("updated_at"))} AS updated_at, fetched_at
FROM checked WHERE reason IS NULL AND source_table = 'orders'
"""

FEED_TYPE_CONFORMANCE = f"""
WITH {CHECKED_FEED}
SELECT table_name, column_name, listed.data_type, count(record_id) AS records,
       count(record_id) - count(text) AS null_values, count(text) - count(typed_text) AS bad_values,
       count(typed_text) AS good_values
FROM listed LEFT JOIN (SELECT * FROM cells WHERE well_formed) USING (table_name, column_name)
GROUP BY ALL
"""

FEED_SCHEMA_DRIFT = f"""
WITH {CHECKED_FEED},
expected AS (SELECT record_id, column_name AS field_name FROM cells WHERE well_formed),
present AS (SELECT record_id, unnest(json_keys(record)) AS field_name FROM records SEMI JOIN expected USING (record_id))
SELECT source_table AS table_name, field_name, drift, count(*) AS records,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, 'added' AS drift FROM (FROM present EXCEPT FROM expected)
      UNION ALL SELECT *, 'omitted' FROM (FROM expected EXCEPT FROM present))
JOIN records USING (record_id)
GROUP BY ALL
"""

FEED_ROUTE_AND_LAND = f"""
WITH {CHECKED_FEED}
SELECT source_schema, source_table, sum(copies)::BIGINT AS deliveries, count(*) - count(reason) AS landed,
       count(reason) AS quarantined, count(DISTINCT row_key) FILTER (reason IS NULL) AS landed_keys,
       max(updated_at) FILTER (reason IS NULL) AS max_updated_at
FROM checked JOIN (SELECT record_id, count(*) AS copies FROM extract_feed GROUP BY 1) USING (record_id)
GROUP BY ALL
"""

LANDING_ADD_COLUMN = f"""
WITH {CHECKED_FEED}
SELECT customer_id, company_name, {read_time("updated_at")} AS updated_at, NULL::VARCHAR AS credit_grade, ingested_at
FROM raw_customers
UNION ALL
SELECT {read_integer(payload_field("customer_id"), "BIGINT")}, {payload_field("company_name")}, {read_time(payload_field("updated_at"))},
       {payload_field("credit_grade")}, date_trunc('second', fetched_at)
FROM checked WHERE reason IS NULL AND source_table = 'customers'
"""


def _cte_for_catalog(catalog: str, query: str) -> str:
    return f"MATERIALIZED (WITH {checked_feed(catalog)} {query})"


def _is_lossless_widening_sql(target_type: str, source_type: str) -> str:
    """Return a SQL predicate that checks whether ``target_type`` can represent every value of ``source_type``."""
    scales, precisions = (
        [
            rf"TRY_CAST(regexp_extract({type_expr}, '{pattern}', 1) AS INT)"
            for type_expr in (target_type, source_type)
        ]
        for pattern in (r",(\d+)", r"(\d+),")
    )
    return f"""coalesce({target_type} IN ({source_type}, 'string')
        OR {source_type} || ' ' || {target_type} IN ('smallint int', 'smallint bigint', 'int bigint')
        OR {target_type} = 'double' AND {source_type} IN ('smallint', 'int', 'float')
        OR {scales[0]} >= {scales[1]} AND {precisions[0]} - {scales[0]} >= {precisions[1]} - {scales[1]}, false)"""


_TYPES = (
    f"SELECT table_name, column_name, landing_type FROM listed WHERE {IS_SOURCE_COLUMN}"
)
# CTEs for the column types in both catalogs, the tables with incompatible type changes, and the migrated schema.
_MIGRATION = f"""
old_types AS {_cte_for_catalog("source_catalog", _TYPES)},
new_types AS {_cte_for_catalog("revised_catalog", _TYPES)},
types AS (
    SELECT table_name, column_name, old_types.landing_type AS was, new_types.landing_type AS now
    FROM old_types FULL JOIN new_types USING (table_name, column_name)),
refused AS (
    SELECT table_name FROM types WHERE was != now AND NOT {_is_lossless_widening_sql("was", "now")} AND NOT {_is_lossless_widening_sql("now", "was")}),
changes AS (
    SELECT *, CASE WHEN table_name IN (FROM refused) THEN 'refused' WHEN was IS NULL THEN 'added'
                   WHEN now IS NULL THEN 'dropped' WHEN {_is_lossless_widening_sql("was", "now")} THEN 'kept' ELSE 'widened' END AS change
    FROM types WHERE was IS NOT NULL OR table_name NOT IN (FROM refused)),
migrated AS (
    SELECT table_name, column_name, change, if(change IN ('added', 'widened'), now, was) AS landing_type
    FROM changes)"""
_LANDED_CELLS = """SELECT record_id, table_name, column_name, text, typed_text, fetched_at
    FROM cells JOIN checked USING (record_id) WHERE reason IS NULL"""

SCHEMA_CHANGE_MIGRATION = f"""
WITH {_MIGRATION},
early AS {_cte_for_catalog("source_catalog", _LANDED_CELLS)},
late AS {_cte_for_catalog("revised_catalog", _LANDED_CELLS)},
landed AS (
    FROM early WHERE fetched_at < '2025-06-24'
    UNION ALL FROM late WHERE fetched_at >= '2025-06-24' AND table_name NOT IN (FROM refused))
SELECT table_name, column_name, change, landing_type, coalesce(landed_rows, 0) AS row_count,
       row_count - coalesce(filled, 0) AS null_count,
       if(landing_type LIKE '%int' OR landing_type LIKE 'decimal%', summed, NULL) AS total
FROM migrated
LEFT JOIN (SELECT table_name, count(DISTINCT record_id) AS landed_rows FROM landed GROUP BY 1) USING (table_name)
LEFT JOIN (SELECT table_name, column_name, count(text) AS filled, sum(TRY_CAST(typed_text AS DECIMAL(38, 6))) AS summed
           FROM landed GROUP BY 1, 2) USING (table_name, column_name)
"""

_VALIDATION_RESULTS = """SELECT * EXCLUDE (offender), if(reason IN ('missing_key', 'bad_value'), offender, NULL) AS offender
    FROM checked"""

QUARANTINE_REPLAY = f"""
WITH {_MIGRATION},
was AS {_cte_for_catalog("source_catalog", _VALIDATION_RESULTS)},
now AS {_cte_for_catalog("revised_catalog", _VALIDATION_RESULTS)},
landed AS {_cte_for_catalog("revised_catalog", _LANDED_CELLS)},
present AS (FROM was WHERE source_table IN (FROM refused) UNION ALL FROM now WHERE source_table NOT IN (FROM refused))
SELECT was.record_id, was.source_schema, was.source_table, was.reason AS old_reason, present.reason IS NULL AS released,
       present.reason, present.offender AS column_name, if(released, present.row_key, NULL) AS row_key,
       if(released, present.updated_at, NULL) AS updated_at,
       if(released, date_trunc('second', was.fetched_at), NULL) AS ingested_at,
       if(released AND regexp_matches(landing_type, 'int|decimal|float|double'),
          TRY_CAST(typed_text AS DECIMAL(38, 6)), NULL) AS landed_number,
       if(released AND landing_type = 'string', text, NULL) AS landed_text
FROM was JOIN present USING (record_id)
LEFT JOIN (FROM landed JOIN migrated USING (table_name, column_name)) AS cell
    ON was.reason = 'bad_value' AND cell.record_id = was.record_id AND cell.column_name = was.offender
WHERE was.reason IS NOT NULL
"""
