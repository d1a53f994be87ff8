"""Approximate nearest neighbour search by cosine similarity over learned partitions.

A router assigns each vector to its most probable partition. Each query probes its top partitions, and their vectors
are reranked exactly. The number of probes is tuned by measuring recall against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tidemark.llm.batches import (
    apply_to_slices,
    repartition_by_keys,
    to_list_array,
    map_slices,
    offsets,
)
from tidemark.llm.learned_partitions import PartitionRouter, train_router
from tidemark.llm.staging import materialize_with_cleanup, sample_by_hash, materialize

# Approximate number of rows on each side of a tile (one partition's vectors and its queries) compared at a time.
TILE_ROWS = 8_192
_QUERY_BATCH_SIZE = 256
_SAMPLES_PER_PARTITION = 32
# Rounding in matrix products varies by row, so candidates within this tolerance of the top-k cutoff are rescored too.
_FLOAT_TOLERANCE = 1e-12
_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, partition INT"


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id``, ``embedding`` and ``partition``, with its router and partition sizes."""

    rows: DataFrame
    router: PartitionRouter
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.router.inner)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).where(
        size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """The vectors in double precision, scaled by powers of two so that no square overflows and no digit changes."""
    values = (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), dimensions)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _to_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimensions)
    return matrix / _lengths(matrix)[:, None]


def build_index(
    vectors: DataFrame, partitions: int | None = None, sample_rows: int = 16_384
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding``, training the router on at most ``sample_rows`` rows.

    The partition count defaults to about the square root of the row count and is capped by the sample size.
    Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or non-finite value, or
    does not have the most common dimensionality. Rows are deduplicated by id, keeping the vector that sorts last.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("dimensions"))
        .count()
    )
    dimensions, num_rows = dimension_counts.orderBy(
        desc("count"), "dimensions"
    ).first() or (1, 0)
    deduplicated = materialize(_deduplicate_by_id(vectors, dimensions))
    sample = _to_unit_vectors(
        sample_by_hash(deduplicated, "vec_id", sample_rows).toArrow()["embedding"],
        dimensions,
    )
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    num_partitions = max(
        min(partitions or math.isqrt(num_rows), len(sample) // _SAMPLES_PER_PARTITION),
        1,
    )
    router = train_router(sample, num_partitions)

    def predict_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_unit_vectors(embeddings, dimensions)).argmax(axis=1),
            pa.int32(),
        )

    indexed = materialize(
        deduplicated.withColumn(
            "partition", apply_to_slices(predict_partition, "INT", col("embedding"))
        )
    )
    return VectorIndex(
        indexed, router, _count_rows_per_partition(indexed, num_partitions)
    )


def _count_rows_per_partition(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _find_nearest(
    queries: pa.Table, candidates: pa.Table, dimensions: int, count: int
) -> pa.Table:
    """Return the ``count`` nearest candidates for each query, excluding self-matches."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_matrix = _to_scaled_matrix(queries["embedding"], dimensions)
    candidate_matrix = _to_scaled_matrix(candidates["embedding"], dimensions)
    query_norms = _lengths(query_matrix)
    candidate_norms = _lengths(candidate_matrix)
    matches = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, _QUERY_BATCH_SIZE
    ):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = (
            query_matrix[batch]
            / query_norms[batch, None]
            @ candidate_matrix.T
            / candidate_norms
        )
        approx_scores[query_ids[batch, None] == vec_ids] = -np.inf
        cutoffs = np.partition(
            approx_scores, -min(count, len(candidate_matrix)), axis=1
        )[:, -min(count, len(candidate_matrix))]
        for query_idx, (row_scores, cutoff) in enumerate(
            zip(approx_scores, cutoffs), start
        ):
            shortlist = np.flatnonzero(row_scores > cutoff - _FLOAT_TOLERANCE)
            scores = (candidate_matrix[shortlist] * query_matrix[query_idx]).sum(
                axis=1
            ) / (candidate_norms[shortlist] * query_norms[query_idx])
            top_k = np.lexsort((vec_ids[shortlist], -scores))[:count]
            matches.append(
                (np.full(len(top_k), query_idx), shortlist[top_k], scores[top_k])
            )
    query_indices, candidate_indices, scores = map(np.concatenate, zip(*matches))
    partitions = candidates["partition"].take(candidate_indices)
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": vec_ids[candidate_indices],
            "score": scores,
            "partition": partitions,
        }
    )


def _rank_top_k(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= count)


def _prune_duplicate_vectors(index: VectorIndex, count: int) -> DataFrame:
    """Keep the ``count + 1`` smallest ids per distinct vector. Duplicates tie, so the rest cannot reach the top k."""
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        index.rows.withColumn("copy", duplicate_rank)
        .where(col("copy") <= count + 1)
        .drop("copy")
    )


def measure_recall_by_probes(
    index: VectorIndex, queries: DataFrame, count: int, sample_queries: int = 512
) -> np.ndarray:
    """Return the recall for each probe count, from 1 up to the number of partitions.

    Ground truth comes from a brute-force scan of the whole index for at most ``sample_queries`` queries. The sampled
    queries are shipped to the executors to avoid shuffling the indexed vectors.
    """
    dimensions = index.dimensions
    num_partitions = len(index.sizes)
    query_sample = (
        sample_by_hash(
            _deduplicate_by_id(queries, dimensions), "vec_id", sample_queries
        )
        .toArrow()
        .sort_by("vec_id")
    )

    def scan(candidates: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return iter(
            _find_nearest(
                query_sample, pa.table(candidates), dimensions, count
            ).to_batches()
        )

    ground_truth = _rank_top_k(
        map_slices(index.rows, "embedding", scan, _MATCH_SCHEMA), count
    ).toArrow()
    if not len(ground_truth):
        return np.ones(num_partitions)
    probe_ranks = np.argsort(
        np.argsort(
            -index.router.logits(
                _to_unit_vectors(query_sample["embedding"], dimensions)
            ),
            axis=1,
        ),
        axis=1,
    )
    query_indices = np.searchsorted(
        query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return np.cumsum(
        np.bincount(
            probe_ranks[query_indices, ground_truth["partition"].to_numpy()],
            minlength=num_partitions,
        )
    ) / len(ground_truth)


def _select_probe_partitions(
    index: VectorIndex, queries: DataFrame, count: int, probes: int
) -> DataFrame:
    """Pair each query with its top ``probes`` partitions, adding more if they are too small to fill the result."""
    router = index.router
    sizes = index.sizes
    dimensions = index.dimensions

    def route(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(
            -router.logits(_to_unit_vectors(embeddings, dimensions)), axis=1
        )
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        probe_mask = ((np.arange(len(sizes)) < probes) | (rows_before <= count)) & (
            sizes[order] > 0
        )
        return to_list_array(
            offsets(probe_mask.sum(axis=1)), order[probe_mask].astype(np.int32)
        )

    partition_ids = apply_to_slices(route, "ARRAY<INT>", col("embedding"))
    routed_queries = materialize(
        _deduplicate_by_id(queries, dimensions).withColumn("partition", partition_ids)
    )
    return routed_queries.withColumn("partition", explode("partition"))


def _group_by_tile(
    df: DataFrame,
    salt_col: str,
    num_salts: Column,
    replica_col: str,
    num_replicas: Column,
) -> GroupedData:
    """Salt rows within each partition, replicate them for every salt of the other side, and group by tile."""
    salted = df.withColumn(salt_col, pmod(xxhash64("vec_id"), num_salts).cast("int"))
    replicated = salted.withColumn(
        replica_col, explode(sequence(lit(0), num_replicas - 1))
    )
    return repartition_by_keys(replicated, "partition", "cell", "block").groupBy(
        "partition", "cell", "block"
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 5,
    *,
    target_recall: float = 0.97,
    probes: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``count`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    ``queries`` must have ``vec_id`` and ``embedding``, and invalid rows are dropped as in ``build_index``. A query
    never matches its own id, and ties go to the smaller id. ``probes`` defaults to the fewest partitions that reach
    ``target_recall`` in ``measure_recall_by_probes``. Large or heavily queried partitions are split into tiles.
    If the index has fewer than ``count`` other rows, all of them are returned.
    Other columns are ignored, and empty input returns no rows.
    """
    dimensions = index.dimensions
    probes = probes or 1 + int(
        np.searchsorted(measure_recall_by_probes(index, queries, count), target_recall)
    )

    def count_tiles(sizes: np.ndarray) -> Column:
        return lit(np.maximum(-(-sizes // tile_rows), 1).astype(np.int32))[
            col("partition")
        ]

    def rerank(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_nearest(tile_queries, candidates, dimensions, count)

    def build() -> DataFrame:
        routed_queries = _select_probe_partitions(index, queries, count, probes)
        num_cells = count_tiles(index.sizes)
        num_blocks = count_tiles(
            _count_rows_per_partition(routed_queries, len(index.sizes))
        )
        candidate_tiles = _group_by_tile(
            _prune_duplicate_vectors(index, count),
            "cell",
            num_cells,
            "block",
            num_blocks,
        )
        matches = (
            _group_by_tile(routed_queries, "block", num_blocks, "cell", num_cells)
            .cogroup(candidate_tiles)
            .applyInArrow(rerank, _MATCH_SCHEMA)
        )
        return _rank_top_k(matches, count).select("query_id", "rank", "vec_id", "score")

    return materialize_with_cleanup(queries.sparkSession, build)
