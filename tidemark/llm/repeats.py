"""Exact substring deduplication across a corpus, by merging Burrows-Wheeler transforms (BWTs).

A single corpus-wide merge would shuffle every byte in each round. Instead, the corpus is partitioned so that all
occurrences of a window land in the same merge, and each merge fits in one task:

1. Assign each window to the group of the first document containing its anchor. Windows with a unique anchor cannot
   be duplicates and are skipped. Adjacent windows in the same group are shuffled together as one text chunk.
2. Shrink groups that are too large for one merge: deduplicate identical chunks, keeping the first, then split and
   regroup any still-oversized groups by longer anchors. This terminates because the longest anchor is the full window.
3. In each task, compute the BWT of each shard of chunks and merge the results. Rows whose longest common prefix (LCP)
   is at least the window size form an interval, in which all but the earliest occurrence are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    octet_length,
    sort_array,
    struct,
)

from tidemark.llm.anchors import find_anchor_runs, concat_text_bytes
from tidemark.llm.batches import (
    map_slices,
    map_group_batches,
    offsets,
    to_binary_array,
    find_run_starts,
    slices,
)
from tidemark.llm.burrows_wheeler import MAX_SHARD_BYTES, merge, transform
from tidemark.llm.staging import (
    deduplicate_by_doc_id,
    materialize_with_cleanup,
    materialize,
)
from tidemark.operators.skew import first_row_per_key
from tidemark.runtime import union_all

# Groups above this size are deduplicated and split. Smaller groups are batched into merges of roughly this size.
MERGE_BYTES = 256 * 1024
_MAX_WINDOW = _WINDOWS_PER_PIECE = 8 * 1024
_SHARD_BYTES = MAX_SHARD_BYTES - _WINDOWS_PER_PIECE - 2 * _MAX_WINDOW
_CHUNK_SCHEMA = "group BIGINT, doc_id BIGINT, start BIGINT, bytes BINARY"
_SPAN_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT"


def _generate_anchor_rows(
    texts: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    runs = find_anchor_runs(
        *concat_text_bytes(texts["text"]), window, (window + 1) // 2
    )
    yield pa.record_batch(
        [
            runs.anchors,
            runs.occurrences,
            texts["doc_id"].take(runs.rows),
            runs.starts,
            runs.windows,
        ],
        ["anchor", "occurrences", "doc_id", "start", "windows"],
    )


def _extract_chunks(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, **metadata: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of ``data`` with their metadata columns, in batches of bounded size."""
    for batch_slice in slices(lengths, 4 * MERGE_BYTES):
        bounds = offsets(lengths[batch_slice])
        chunk_data = data[
            np.repeat(starts[batch_slice] - bounds[:-1], lengths[batch_slice])
            + np.arange(bounds[-1])
        ]
        columns = {name: values[batch_slice] for name, values in metadata.items()}
        yield pa.record_batch(columns | {"bytes": to_binary_array(bounds, chunk_data)})


def _build_initial_chunks(
    texts: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Build chunks from each text's sorted ``runs``, merging adjacent runs in the same group."""
    data, bounds = concat_text_bytes(texts["text"])
    rows = np.repeat(
        np.arange(len(texts)), pc.list_value_length(texts["runs"]).to_numpy()
    )
    starts, window_counts, groups = (
        field.to_numpy() for field in texts["runs"].flatten().flatten()
    )
    gap_offsets = starts - offsets(window_counts)[:-1]
    first_runs = find_run_starts(
        rows, groups, gap_offsets, starts // _WINDOWS_PER_PIECE
    )
    rows = rows[first_runs]
    starts = starts[first_runs]
    lengths = np.add.reduceat(window_counts, first_runs) + window - 1
    doc_ids = texts["doc_id"].to_numpy()[rows]
    return _extract_chunks(
        data,
        bounds[rows] + starts,
        lengths,
        group=groups[first_runs],
        doc_id=doc_ids,
        start=starts,
    )


def _refine_chunks(
    pieces: pa.RecordBatch, window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    data, bounds = concat_text_bytes(pieces["bytes"])
    rows, starts, window_counts, anchors, _ = find_anchor_runs(
        data, bounds, window, anchor_bytes
    )
    doc_ids = pieces["doc_id"].to_numpy()[rows]
    base_offsets = pieces["start"].to_numpy()[rows]
    lengths = window_counts + window - 1
    return _extract_chunks(
        data,
        bounds[rows] + starts,
        lengths,
        group=anchors,
        doc_id=doc_ids,
        start=base_offsets + starts,
    )


def _find_repeated_spans(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of windows that have an earlier occurrence in these chunks."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, bounds = concat_text_bytes(pieces["bytes"])
    lengths = np.diff(bounds)
    window_mask = np.append(
        np.arange(len(data)) + window <= np.repeat(bounds[1:], lengths), False
    )

    transforms, positions = [], []
    for shard in slices(lengths, _SHARD_BYTES):
        shard_start = bounds[shard.start]
        shard_end = bounds[shard.stop]
        suffix_array, bwt = transform(data[shard_start:shard_end])
        transforms.append(bwt)
        positions.append(
            np.where(
                shard_start + suffix_array < shard_end,
                shard_start + suffix_array,
                len(data),
            )
        )
    interleave, lcp = merge(transforms, window)

    merged_positions = np.concatenate(positions)[interleave]
    is_full_window = window_mask[merged_positions]
    interval_starts = find_run_starts(np.cumsum(lcp < window)[is_full_window])
    window_mask[
        np.minimum.reduceat(merged_positions[is_full_window], interval_starts)
    ] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(bounds, run_starts, side="right") - 1
    base_offsets = pieces["start"].to_numpy()[rows] - bounds[rows]
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(rows),
            "start": base_offsets + run_starts,
            "end": base_offsets + run_ends + window - 1,
        }
    )


def _compute_merged_spans(pieces: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans in the chunks. Each group must fit in a single merge."""

    def merge_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_starts = find_run_starts(batch["group"].to_numpy())
        group_sizes = np.add.reduceat(
            pc.binary_length(batch["bytes"]).to_numpy(), group_starts
        )
        group_bounds = [*group_starts.tolist(), len(batch)]
        for groups in slices(group_sizes, MERGE_BYTES // 2):
            yield _find_repeated_spans(
                batch[group_bounds[groups.start] : group_bounds[groups.stop]], window
            )

    return map_group_batches(pieces, "group", merge_groups, _SPAN_SCHEMA)


def _route_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Extract candidate duplicate chunks, each grouped under the first document that contains its anchors."""
    schema = (
        "anchor BIGINT, occurrences BIGINT, doc_id BIGINT, start BIGINT, windows BIGINT"
    )
    runs = map_slices(
        texts, "text", partial(_generate_anchor_rows, window=window), schema
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), F.min("doc_id").alias("group")
    )
    anchor_groups = materialize(anchors.where("occurrences > 1").drop("occurrences"))
    sorted_runs = sort_array(collect_list(struct("start", "windows", "group"))).alias(
        "runs"
    )
    runs_by_doc = materialize(
        runs.join(anchor_groups, "anchor").groupBy("doc_id").agg(sorted_runs)
    )
    return map_slices(
        texts.join(runs_by_doc, "doc_id"),
        "text",
        partial(_build_initial_chunks, window=window),
        _CHUNK_SCHEMA,
    )


def _spans(pieces: DataFrame, window: int, merge_bytes: int) -> Iterator[DataFrame]:
    """Yield DataFrames of duplicate spans: groups that fit in a merge first, then oversized groups as they shrink."""
    for anchor_bytes in (None, (3 * window + 3) // 4, window):
        group_sizes = pieces.groupBy("group").agg(
            F.sum(octet_length("bytes")).alias("size")
        )
        oversized_groups = materialize(group_sizes.where(col("size") > merge_bytes))
        if oversized_groups.isEmpty():
            break
        yield materialize(
            _compute_merged_spans(
                pieces.join(oversized_groups, "group", "left_anti"), window
            )
        )
        remaining = pieces.join(oversized_groups, "group", "left_semi")
        if anchor_bytes:
            refine = partial(_refine_chunks, window=window, anchor_bytes=anchor_bytes)
            remaining = map_slices(
                remaining.repartition("doc_id", "start"), "bytes", refine, _CHUNK_SCHEMA
            )
        remaining = materialize(remaining)
        pieces = materialize(
            first_row_per_key(
                remaining, ["group", "bytes"], [col("doc_id"), col("start")]
            )
        )
        spans = remaining.selectExpr(
            "doc_id", "start", "start + octet_length(bytes) AS end"
        )
        yield spans.join(
            pieces.select("doc_id", "start"), ["doc_id", "start"], "left_anti"
        )
    yield materialize(_compute_merged_spans(pieces, window))


def find_repeats(
    docs: DataFrame, window: int = 100, merge_bytes: int = MERGE_BYTES
) -> DataFrame:
    """Find the maximal spans covered by substrings of ``window`` bytes that have an earlier occurrence.

    Returns one row per span: ``doc_id``, ``start`` and exclusive ``end``, as UTF-8 byte offsets. An occurrence is
    earlier if it has a smaller document id, or a smaller offset in the same document, even if the two overlap.
    Substrings never cross document boundaries. Null text is treated as empty, rows with null ids are dropped, and
    rows are deduplicated by ``doc_id``. Other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= window <= _MAX_WINDOW:
        raise ValueError(f"the window must be from 1 to {_MAX_WINDOW} bytes")

    def build_spans() -> DataFrame:
        spans = union_all(
            _spans(
                materialize(_route_chunks(deduplicate_by_doc_id(docs), window)),
                window,
                merge_bytes,
            )
        )
        over_clause = "OVER (PARTITION BY doc_id ORDER BY start)"
        marked = spans.selectExpr(
            "*", f"IF(lag(end) {over_clause} >= start, NULL, start) AS opening"
        )
        with_merged_start = marked.selectExpr(
            "doc_id", f"max(opening) {over_clause} AS first", "end"
        )
        return with_merged_start.groupBy("doc_id", col("first").alias("start")).agg(
            F.max("end").alias("end")
        )

    return materialize_with_cleanup(docs.sparkSession, build_spans)


def remove_repeats(
    docs: DataFrame, window: int = 100, merge_bytes: int = MERGE_BYTES
) -> DataFrame:
    """Return one row per ``doc_id`` with sorted ``spans`` from ``find_repeats`` and the remaining bytes in ``kept``.

    A span boundary may split a multibyte character, so ``kept`` is binary; convert it to text with ``make_valid_utf8``.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans = find_repeats(docs, window, merge_bytes).groupBy("doc_id").agg(sorted_spans)
    with_spans = (
        deduplicate_by_doc_id(docs)
        .join(spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
    )

    def remove_spans(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cleaned_texts = []
        for text, duplicate_spans in zip(
            texts["text"].cast(pa.binary()).to_pylist(), texts["spans"].to_pylist()
        ):
            bounds = [
                0,
                *[offset for span in duplicate_spans for offset in span.values()],
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield texts.drop_columns("text").append_column(
            "kept", pa.array(cleaned_texts, pa.binary())
        )

    schema = "doc_id BIGINT, spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept BINARY"
    return map_slices(with_spans, "text", remove_spans, schema)
