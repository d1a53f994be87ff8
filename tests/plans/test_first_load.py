"""Test paginated initial loads and resumable backfills."""

import pytest

from tests.support import MemorySource, Stopped, day, stop_before_publishing, values
from tidemark import ReplicationConfig
from tidemark.plans.first_load import backfill, read_page, write_pages
from tidemark.plans.replicate import discover_table_loads

CHANGE_DAYS = [1, 2, 2, 2, 2, 3, 4, 5, 6]


@pytest.fixture(params=["files", "database"])
def load(request, spark, warehouse):
    rows = [
        (key, "a", day(change_day)) for key, change_day in enumerate(CHANGE_DAYS)
    ] + [(99, "undated", None)]
    source = MemorySource(spark).put("items", rows)
    source.reads_ranges = request.param == "database"
    return discover_table_loads(source, warehouse, ReplicationConfig("cdc"))["items"]


def test_pages_can_be_read_independently(any_spark, tmp_path):
    pages_dir = str(tmp_path / "pages")
    write_pages(
        any_spark.range(500).selectExpr("499 - id AS id"),
        ["id"],
        pages_dir,
        page_rows=3,
    )
    assert values(read_page(any_spark, pages_dir, 0), "id") == [0, 1, 2]
    assert values(read_page(any_spark, pages_dir, 166), "id") == [498, 499]


def test_backfill_keeps_rows_with_equal_watermarks_in_same_step(load):
    assert list(backfill(load, steps=3)) == [
        (None, day(2), 5),
        (day(2), day(5), 3),
        (day(5), day(6), 1),
    ]


def test_backfill_interrupted_before_watermark_commit_resumes_without_duplicates(
    load, warehouse
):
    steps = backfill(load, steps=3)
    next(steps)
    with stop_before_publishing(warehouse.watermarks.path), pytest.raises(Stopped):
        next(steps)
    assert [step.to_watermark for step in backfill(load, steps=3)] == [day(5), day(6)]
    assert values(load.landing.read(), "id") == list(range(len(CHANGE_DAYS)))
