"""Tests for the size checks that determine how an input is read."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import get_physical_plan
from tidemark.runtime import ensure_parallelism, is_small


@pytest.mark.parametrize(
    ("rows_per_group", "dealt_out"), [(2_000_000, True), (10_000, False)]
)
def test_repartitions_only_when_scan_leaves_cores_idle(
    spark, tmp_path, monkeypatch, rows_per_group, dealt_out
):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    path = str(tmp_path / "numbers.parquet")
    pq.write_table(
        pa.table({"x": np.random.default_rng(1).random(1_500_000)}),
        path,
        row_group_size=rows_per_group,
    )
    assert (
        "Exchange" in get_physical_plan(ensure_parallelism(spark.read.parquet(path)))
    ) == dealt_out


def test_is_small_uses_input_size_not_estimated_output_size(spark):
    assert is_small(spark.range(1_000))
    assert not is_small(spark.range(10**9).where("id = 1").distinct())
