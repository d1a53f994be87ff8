"""Tests for extracting a table in balanced key ranges that can be refetched individually."""

from collections import Counter
from math import ceil

from tests.support import run_sql, collect_sorted_rows, values
from tidemark.plans.range_extract import PagedCopy
from tidemark.runtime import create_local_df
from tidemark.sales.loading import key_range_extract

KEYS = [
    (site, number)
    for site in (None, "", "a", "a ", "é")
    for number in (None, -1, 2**40)
]


def test_pages_are_ordered_by_key_and_refetch_is_idempotent(any_spark, warehouse):
    source_df = create_local_df(
        any_spark, [*KEYS, *[("a", -1)] * 30], "site STRING, number BIGINT"
    )
    paged_copy = PagedCopy(
        warehouse.output("copy"),
        warehouse.output("pages"),
        ["site", "number"],
        page_rows=6,
    )
    paged_copy.extract(source_df)
    extracted_rows = collect_sorted_rows(paged_copy.rows.read())
    assert [row[:2] for row in extracted_rows] == collect_sorted_rows(source_df)
    assert [row[2] for row in extracted_rows] == [0] * 6 + [1] * 32 + [2] * 4 + [3] * 3

    for page_no in (0, 2, 3):
        paged_copy.refetch(source_df, page_no)
    assert collect_sorted_rows(paged_copy.rows.read()) == extracted_rows
    assert values(paged_copy.read_page(3), "site") == ["é"] * 3


def test_empty_table_has_no_pages(spark, warehouse):
    paged_copy = PagedCopy(warehouse.output("copy"), warehouse.output("pages"), ["id"])
    paged_copy.extract(spark.range(0))
    assert paged_copy.rows.read().isEmpty() and paged_copy.ranges.read().isEmpty()


def test_sales_tables_are_fully_extracted_in_balanced_pages(spark, data_root):
    data_dir = data_root / "sf0.01"
    extracted_rows = collect_sorted_rows(key_range_extract(spark, str(data_dir)))
    keys = {
        "src_orders": "NULL, order_id",
        "raw_orders": "product_name, NULL",
        "raw_stock": "site_code, product_id",
    }
    for table, key in keys.items():
        rows = [row[1:] for row in extracted_rows if row[0] == table]
        counts = run_sql(data_dir, f"SELECT {key}, count(*) FROM {table} GROUP BY ALL")
        assert Counter(row[:3] for row in rows) == Counter(
            zip(*[column.to_pylist() for column in counts.columns])
        )
        pages = [row[3] for row in rows]
        assert pages == sorted(pages) and pages[-1] < ceil(
            sum(row[2] for row in rows) / 5_000
        )
        for page_no in range(pages[-1] + 1):
            rows_per_key = [row[2] for row in rows if row[3] == page_no]
            assert sum(rows_per_key) - max(rows_per_key) <= 10_000
