"""Tests that file streams process each file exactly once, in size-limited micro-batches."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import values
from tidemark.streaming.runner import read_file_stream, start_foreach_batch


def test_files_with_old_mtimes_are_processed_one_per_batch(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    table = warehouse.output("numbers")
    input_dir.mkdir()

    def process_available_files():
        stream_df = read_file_stream(
            spark, str(input_dir), spark.range(0).schema, max_files=1
        )
        start_foreach_batch(
            stream_df, table.append, warehouse.checkpoint("numbers")
        ).awaitTermination()

    pq.write_table(pa.table({"id": [0]}), input_dir / "new.parquet")
    process_available_files()
    for row_id in (1, 2):
        restored_path = input_dir / f"restored-{row_id}.parquet"
        pq.write_table(pa.table({"id": [row_id]}), restored_path)
        os.utime(restored_path, (10**9, 10**9))
    process_available_files()
    assert (values(table.read(), "id"), table.revision) == ([0, 1, 2], 3)
