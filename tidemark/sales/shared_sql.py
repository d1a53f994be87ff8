"""Shared SQL fragments for the DuckDB reference queries that accompany each module.

The queries define expected results as directly as possible, are not optimized for scale, and share no code with the
Spark jobs. They read each table through a view of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

TABLES = ("customers", "orders", "products")
SOURCE_COLUMNS = {
    "customers": "customer_id company_name industry annual_revenue employee_count region created_at updated_at "
    "is_deleted".split(),
    "orders": "order_id customer_id product_name quantity unit_price total_amount order_status order_date "
    "updated_at".split(),
    "products": "product_id product_name category list_price cost_price supplier in_stock updated_at".split(),
}
CUSTOMER_VALUES = "company_name, industry, annual_revenue, employee_count, region"
OPEN_END_TIMESTAMP = "TIMESTAMP '9999-12-31'"
EFFECTIVE_TO_TEXT = "strftime(effective_to, '%Y-%m-%d %H:%M:%S.%f') AS effective_to"

_MONEY_COLUMNS = {
    "annual_revenue",
    "unit_price",
    "total_amount",
    "list_price",
    "cost_price",
}
_TIME_COLUMNS = {"created_at", "updated_at", "order_date"}
_FLAG_COLUMNS = {"is_deleted", "in_stock"}


def key(table: str) -> str:
    """Return the name of a table's key column."""
    return SOURCE_COLUMNS[table][0]


def columns(table: str) -> str:
    """Return a table's source columns as a comma-separated list."""
    return ", ".join(SOURCE_COLUMNS[table])


def union_per_table(
    build_query: Callable[[str], str], tables: tuple[str, ...] = TABLES
) -> str:
    """Combine one query per table with UNION ALL, adding ``table_name`` as the first column."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM ({build_query(table)})"
        for table in tables
    )


def read_time(text: str) -> str:
    """Return SQL that parses an epoch-millisecond or ISO-format string as a timestamp."""
    iso_pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?"
    return rf"""CASE WHEN regexp_full_match({text}, ' *-?\d{{1,13}} *') THEN epoch_ms(TRY_CAST({text} AS BIGINT))
        WHEN regexp_full_match({text}, ' *{iso_pattern} *') THEN TRY_CAST(trim({text}) AS TIMESTAMP) END"""


def read_money(text: str, decimal: str = "DECIMAL(15, 2)") -> str:
    """Return SQL that parses a monetary string as a decimal."""
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+(\.\d+)? *') THEN TRY_CAST({text} AS {decimal}) END"


def read_flag(text: str) -> str:
    """Return SQL that parses a string as a boolean."""
    return f"""CASE WHEN lower(trim({text}, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim({text}, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def to_epoch_millis(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"((epoch_us({timestamp}) - (epoch_us({timestamp}) % 1000 + 1000) % 1000) // 1000)"


def truncate_to_millis(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to millisecond precision."""
    return f"epoch_ms({to_epoch_millis(timestamp)})"


def stored_watermark(table: str) -> str:
    """Return a subquery for the loader's stored watermark for a table."""
    return f"(SELECT max(max_value) FROM sync_state WHERE table_name = '{table}')"


def rows_after_watermark(table: str) -> str:
    """Return a subquery for the source rows that an incremental load extracts."""
    return f"(SELECT * FROM src_{table} WHERE updated_at > coalesce({stored_watermark(table)}, '-infinity'))"


def union_landing_with_source(table: str, source: str) -> str:
    """Return a subquery that unions a landing table with source rows cast to the landing format."""

    def to_landing_expr(name: str) -> str:
        if name in _TIME_COLUMNS:
            return f"{to_epoch_millis(name)}::VARCHAR"
        return f"{name}::VARCHAR" if name in _MONEY_COLUMNS | _FLAG_COLUMNS else name

    select_list = ", ".join(map(to_landing_expr, SOURCE_COLUMNS[table]))
    return f"(SELECT {columns(table)} FROM raw_{table} UNION ALL SELECT {select_list} FROM {source})"


def row_hash(column_names: list[str]) -> str:
    """Return SQL that computes the MD5 hash of a landing row over the given columns."""
    return (
        "md5("
        + " || '|' || ".join(f"coalesce({name}::VARCHAR, '')" for name in column_names)
        + ")"
    )


def ascending_row_order(table: str) -> str:
    """Return the ORDER BY list that breaks ties between landing rows: all source columns ascending, nulls first."""
    return ", ".join(f"{name} NULLS FIRST" for name in SOURCE_COLUMNS[table])


def build_scd2_history(versions: str, keys: str) -> str:
    """Return a subquery that adds ``effective_to``, ``is_current`` and ``version`` to deduplicated versions."""
    window = (
        f"({'PARTITION BY ' + keys if keys else ''} ORDER BY effective_from, row_hash)"
    )
    return f"""(SELECT *, coalesce(lead(effective_from) OVER chain, {OPEN_END_TIMESTAMP}) AS effective_to,
        lead(effective_from) OVER chain IS NULL AS is_current, row_number() OVER chain AS version
        FROM {versions} WINDOW chain AS {window})"""


def history(table: str, landing: str | None = None, keyed: bool = True) -> str:
    """Return a subquery for the typed SCD2 history of a landing table."""

    def to_typed_expr(name: str) -> str:
        if name in _TIME_COLUMNS:
            return read_time(name)
        if name in _MONEY_COLUMNS:
            return read_money(name)
        return read_flag(name) if name in _FLAG_COLUMNS else name

    column_names = SOURCE_COLUMNS[table]
    is_deleted_expr = (
        read_flag("coalesce(is_deleted, 'false')")
        if "is_deleted" in column_names
        else "false"
    )
    select_list = ", ".join(
        f"{to_typed_expr(name)} AS {name}"
        for name in column_names
        if name != "is_deleted"
    )
    deduplicated = f"""FROM (SELECT *, {row_hash(column_names)} AS row_hash FROM {landing or "raw_" + table})
        QUALIFY row_number() OVER (PARTITION BY {key(table)}, row_hash ORDER BY {ascending_row_order(table)}) = 1"""
    versions = f"""(SELECT *, updated_at AS effective_from
        FROM (SELECT {select_list}, {is_deleted_expr} AS is_deleted, row_hash FROM ({deduplicated}))
        WHERE updated_at IS NOT NULL AND is_deleted IS NOT NULL)"""
    return build_scd2_history(versions, key(table) if keyed else "")


def current(table: str, landing: str | None = None) -> str:
    """Return a subquery for the current version of each key, excluding deleted keys."""
    return (
        f"(SELECT * FROM {history(table, landing)} WHERE is_current AND NOT is_deleted)"
    )


def tier(revenue: str) -> str:
    """Return SQL that maps revenue to its tier."""
    return f"""CASE WHEN {revenue} >= 10000000 THEN 'ENTERPRISE' WHEN {revenue} >= 5000000 THEN 'MID_MARKET'
        WHEN {revenue} >= 2000000 THEN 'COMMERCIAL' ELSE 'STARTUP' END"""


def unicode_upper(text: str) -> str:
    """Return SQL that uppercases a string, handling common two-letter expansions that DuckDB maps to one character."""
    return f"upper(replace(replace(replace(nullif({text}, ''), 'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'))"


STOCK_HISTORY = build_scd2_history(
    f"""(SELECT product_id, site_code, on_hand, reorder_level, min(ingested_at) AS effective_from,
        {row_hash(["product_id", "site_code", "on_hand", "reorder_level"])} AS row_hash FROM raw_stock GROUP BY ALL)""",
    "product_id, site_code",
)
