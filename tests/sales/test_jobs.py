"""Compare each sales job with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from tests.sales.awkward import write_tables
from tests.support import to_row_multiset, run_sql
from tidemark.sales.jobs import JOBS

REFERENCE_SQL = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}
_MAX_CONCURRENT_JOBS = 8


def kind_of(data_type: pa.DataType) -> str:
    """Return the type name, omitting decimal precision because the two engines derive it differently."""
    return (
        f"decimal with scale {data_type.scale}"
        if pa.types.is_decimal(data_type)
        else str(data_type)
    )


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "sample": data_root / "sf0.01",
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), size=120),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), size=0),
    }


@pytest.fixture(scope="module")
def results(request, spark, spark_at_scale, folders):
    """Run the jobs for all selected tests concurrently. Jobs on the edge-case tables use large-scale query plans."""

    def run_job(name: str, tables: str):
        return JOBS[name](
            spark_at_scale if tables == "awkward" else spark, str(folders[tables])
        ).toArrow()

    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_job_matches_its_sql(results, folders, name, tables):
    expected = run_sql(folders[tables], REFERENCE_SQL[name])
    actual = results[name, tables].result()
    assert actual.column_names == expected.column_names
    assert [*map(kind_of, actual.schema.types)] == [
        *map(kind_of, expected.schema.types)
    ]
    assert to_row_multiset(actual) == to_row_multiset(expected)
    assert actual.num_rows or tables != "sample"


def test_only_exempt_jobs_lack_reference_sql():
    jobs_without_sql = {
        name
        for name in JOBS
        if name not in REFERENCE_SQL and not name.startswith("approx_")
    }
    assert jobs_without_sql == {
        "load_volume_model",
        "customer_deletion_risk",
        "key_range_extract",
    }


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in JOBS.values())
