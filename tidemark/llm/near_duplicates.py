"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF shingles.

Duplicates raise the document frequency of their shared shingles, while shingles introduced by an edit stay rare. With
TF-IDF alone, the penalty for an edit would therefore grow with the number of duplicates. Each document is also sketched
and compared by raw term frequency, which is independent of the corpus, and a pair can match under either weighting.

Documents that agree on a weighted MinHash band share an LSH bucket. Buckets are never exploded into candidate pairs.
Members are first compared with a single pivot, which resolves a group of true duplicates in linear time. Only members
still outside the bucket's largest group are then compared with the rest, so no edges are lost to a bucket size cap.
Comparisons run in tiles of bounded size, and each tile emits only edges that merge two groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.batches import repartition_by_keys, map_group_batches, find_run_starts
from tidemark.llm.shingles import (
    BlockFrequencies,
    find_repeated_shingles,
    count_shingles,
    build_word_table,
)
from tidemark.llm.staging import (
    deduplicate_by_doc_id,
    materialize_with_cleanup,
    materialize,
)
from tidemark.llm.weighted_minhash import WeightedSet, band_keys, weighted_jaccard
from tidemark.operators.identity import connected_components
from tidemark.operators.skew import first_row_per_key

# Approximate number of documents on each side of a comparison tile.
TILE_SIZE = 128
# Prevents rounding error from rejecting a similarity exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "totals": pa.list_(pa.float64()),
        "shared_totals": pa.list_(pa.float64()),
        "buckets": pa.list_(pa.int64()),
        "words": pa.binary(),
        "weights": pa.binary(),
    }
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if they reach the threshold under either of two weightings. TF-IDF weights a shingle by its
    count in the document times ``1 + ln((1 + N) / (1 + df))``, where ``df`` of the ``N`` documents contain it; this
    tolerates differing boilerplate. Term frequency uses the count alone, so the penalty for an edit is independent of
    group size. Each weighting has its own ``bands``. With the defaults, a pair at the threshold shares a bucket with
    99.99% probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_rows: int = 5


def _compute_shingle_weights(tf_idf: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a document's shingle weights, with one row per weighting."""
    return np.array([tf_idf, counts], np.float64)


def _build_sketches(words: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute shingle weights and LSH buckets for documents that could have a near-duplicate.

    Shingles unique to a document can only lower its similarity to others, so a document with too much weight on them
    cannot have a near-duplicate and is skipped. ``totals`` holds the document's total weight under each weighting,
    and ``shared_totals`` holds the weight of its shingles that also occur in another document.
    """
    shingle_size = config.shingle_words
    num_docs = words.count()

    def sketch_block(documents: pa.Table, repeated_shingles: pa.Table) -> pa.Table:
        frequencies = BlockFrequencies(repeated_shingles)
        rows = []
        for doc_id, word_hashes in zip(
            documents["doc_id"].to_pylist(), documents["words"].to_pylist()
        ):
            shingles, counts = count_shingles(word_hashes, shingle_size)
            doc_freqs = frequencies.of(shingles)
            tf_idf = (counts * (1 + np.log((1 + num_docs) / (1 + doc_freqs)))).astype(
                np.float32
            )
            weightings = _compute_shingle_weights(tf_idf, counts)
            totals = weightings.sum(axis=1)
            shared_totals = weightings[:, doc_freqs > 1].sum(axis=1)
            if (shared_totals >= (config.threshold - _FLOAT_TOLERANCE) * totals).any():
                weighted_sets = [
                    WeightedSet(shingles, weights) for weights in weightings
                ]
                buckets = np.concatenate(
                    [
                        band_keys(s, config.bands, config.band_rows)
                        for s in weighted_sets
                    ]
                )
                rows.append(
                    (
                        doc_id,
                        xxhash.xxh3_128_digest(word_hashes),
                        totals,
                        shared_totals,
                        buckets,
                        word_hashes,
                        tf_idf.tobytes(),
                    )
                )
        return pa.Table.from_pylist(
            [dict(zip(_SKETCH_SCHEMA.names, row)) for row in rows], _SKETCH_SCHEMA
        )

    repeated_shingles = materialize(find_repeated_shingles(words, shingle_size))
    blocks = (
        repartition_by_keys(words, "block")
        .groupBy("block")
        .cogroup(repartition_by_keys(repeated_shingles, "block").groupBy("block"))
    )
    return blocks.applyInArrow(sketch_block, from_arrow_schema(_SKETCH_SCHEMA))


def _find_tile_edges(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[dict[str, int]]:
    """Yield an edge for each near-duplicate probe-target pair in a tile that merges two groups."""
    groups = tile["group"].to_pylist()
    is_probe = tile["probing"].to_numpy(zero_copy_only=False)
    totals, shared_totals, buckets = (
        tile[name].flatten().to_numpy().reshape(len(groups), -1)
        for name in ("totals", "shared_totals", "buckets")
    )
    min_similarity = config.threshold - _FLOAT_TOLERANCE
    parents = {group: group for group in groups}

    @cache
    def get_weighted_sets(row: int) -> list[WeightedSet]:
        shingles, counts = count_shingles(
            tile["words"][row].as_py(), config.shingle_words
        )
        tf_idf = np.frombuffer(tile["weights"][row].as_py(), np.float32)
        return [
            WeightedSet(shingles, weights)
            for weights in _compute_shingle_weights(tf_idf, counts)
        ]

    def is_near_duplicate(probe: int, target: int, can_match: np.ndarray) -> bool:
        return any(
            weighted_jaccard(*pair) >= min_similarity
            for pair in compress(
                zip(get_weighted_sets(probe), get_weighted_sets(target)), can_match
            )
        )

    def find_root(group: int) -> int:
        while parents[group] != group:
            parents[group] = group = parents[parents[group]]
        return group

    for probe in np.flatnonzero(is_probe).tolist():
        max_intersection = np.minimum(shared_totals, shared_totals[probe])
        can_match = max_intersection >= min_similarity * (
            totals + totals[probe] - max_intersection
        )
        for target in np.flatnonzero(
            ~is_probe & can_match.any(axis=1) & (buckets == buckets[probe]).any(axis=1)
        ).tolist():
            a = find_root(groups[probe])
            b = find_root(groups[target])
            if a != b and is_near_duplicate(probe, target, can_match[target]):
                parents[b] = a
                yield {"a": a, "b": b}


def _join_aggregate(df: DataFrame, agg_df: DataFrame, *keys: str) -> DataFrame:
    """Join ``df`` to a per-key aggregate.

    The aggregate is materialized first because AQE only splits skewed keys when both join inputs are plain shuffles.
    """
    return df.join(materialize(agg_df), list(keys))


def _assign_tiles(probes: DataFrame, targets: DataFrame, tile_side: int) -> DataFrame:
    """Assign documents to tiles so that every probe and target sharing a bucket also share a ``tile``.

    Both inputs have ``hub``, ``bucket``, ``doc_id`` and ``group``. Buckets with the same hub overlap heavily, so they
    share tiles, and a document is shuffled once per tile rather than once per pair or bucket. For the same reason,
    the opposite-side chunks of a document's buckets are deduplicated before being exploded into rows.
    """
    columns = "hub", "bucket", "doc_id", "group"
    combined = probes.selectExpr(*columns, "true AS probing").union(
        targets.selectExpr(*columns, "false")
    )
    chunk_counts = combined.groupBy("hub", "probing").agg(
        ceil(count_distinct("doc_id") / tile_side).alias("chunks")
    )
    chunk_id = expr("CAST(pmod(xxhash64(doc_id), chunks) AS INT)")
    chunked = materialize(
        _join_aggregate(combined, chunk_counts, "hub", "probing").withColumn(
            "chunk", chunk_id
        )
    )
    opposite_chunks = chunked.groupBy("bucket", expr("NOT probing AS probing")).agg(
        collect_set("chunk").alias("faced")
    )
    per_doc = _join_aggregate(chunked, opposite_chunks, "bucket", "probing").groupBy(
        "hub", "probing", "chunk", "doc_id", "group"
    )
    distinct_chunks = per_doc.agg(
        expr("array_distinct(flatten(collect_set(faced))) AS faced")
    )
    tile_expr = (
        "xxhash64(hub, IF(probing, chunk, facing), IF(probing, facing, chunk)) AS tile"
    )
    return distinct_chunks.withColumn("facing", explode("faced")).selectExpr(
        tile_expr, "probing", "doc_id", "group"
    )


def _find_edges(
    probes: DataFrame,
    targets: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
    tile_side: int,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting the groups of near-duplicate probes and targets that share a bucket."""
    tile_assignments = _assign_tiles(probes, targets, tile_side)

    def find_batch_edges(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = pairwise(
            [*find_run_starts(tiles["tile"].to_numpy()).tolist(), len(tiles)]
        )
        edges = [
            edge
            for start, end in bounds
            for edge in _find_tile_edges(tiles[start:end], config)
        ]
        yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)

    return map_group_batches(
        tile_assignments.join(sketches.drop("digest"), "doc_id"),
        "tile",
        find_batch_edges,
        "a BIGINT, b BIGINT",
    )


def _relabel_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``group`` with the representative of its connected component, if it has one."""
    joined = df.join(components.toDF("group", "leader"), "group", "left")
    return joined.withColumn("group", coalesce("leader", "group")).drop("leader")


def _assign_groups(
    sketches: DataFrame, config: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Assign a ``group`` to every sketched ``doc_id``. Identical word sequences are deduplicated before matching."""
    unique_docs = materialize(
        first_row_per_key(
            sketches.drop("words", "weights"), ["digest"], [col("doc_id")]
        )
    )
    bucket_entries = unique_docs.selectExpr(
        "explode(buckets) AS bucket",
        "doc_id",
        "shared_totals[0] / totals[0] AS centrality",
    )
    pivot_expr = expr("max_by(doc_id, (centrality, doc_id)) AS hub")
    pivots = bucket_entries.groupBy("bucket").agg(pivot_expr, expr("count(*) AS size"))
    members = _join_aggregate(bucket_entries, pivots.where("size > 1"), "bucket")
    members = materialize(
        members.selectExpr("hub", "bucket", "doc_id", "doc_id AS group")
    )
    non_pivots = members.where("doc_id != hub")
    pivot_components = connected_components(
        _find_edges(
            members.where("doc_id = hub"), non_pivots, sketches, config, tile_side
        )
    )

    non_pivots = materialize(_relabel_groups(non_pivots.drop("hub"), pivot_components))
    group_sizes = non_pivots.groupBy("bucket", "group").count().groupBy("bucket")
    multi_group_buckets = group_sizes.agg(
        expr("max_by(group, (count, group)) AS hub"), expr("count(*) AS size")
    ).where("size > 1")
    unresolved = materialize(_join_aggregate(non_pivots, multi_group_buckets, "bucket"))
    remaining_components = connected_components(
        _find_edges(
            unresolved.where("group != hub"), unresolved, sketches, config, tile_side
        )
    )

    groups = _relabel_groups(
        _relabel_groups(
            unique_docs.selectExpr("digest", "doc_id AS group"), pivot_components
        ),
        remaining_components,
    )
    return (
        sketches.select("digest", "doc_id")
        .join(groups, "digest")
        .select("doc_id", "group")
    )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Group near-duplicates transitively and return ``group_id`` and ``is_duplicate`` for each ``doc_id``.

    ``group_id`` is the smallest id in the group. Matching ignores case and punctuation. Texts shorter than one shingle
    match only on identical words, and texts with no words only on identical text; null is treated as empty. Rows with
    a null id are dropped, and rows that share an id are treated as one document. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """

    def build() -> DataFrame:
        words = materialize(
            build_word_table(deduplicate_by_doc_id(docs), config.shingle_words)
        )
        groups = materialize(
            _assign_groups(
                materialize(_build_sketches(words, config)), config, tile_side
            )
        )
        with_min_id = _join_aggregate(
            groups, groups.groupBy("group").agg(F.min("doc_id").alias("first")), "group"
        )
        all_docs = words.select("doc_id").join(with_min_id, "doc_id", "left")
        return all_docs.selectExpr(
            "doc_id",
            "coalesce(first, doc_id) AS group_id",
            "coalesce(first < doc_id, false) AS is_duplicate",
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, unchanged.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id cannot be compared and
    are dropped.
    """
    representatives = group_near_duplicates(docs, config).where("NOT is_duplicate")
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row")).join(
        representatives, "doc_id", "left_semi"
    )
    return first_row_per_key(
        rows, ["doc_id"], [desc("row.text"), xxhash64(to_json("row"))]
    ).select("row.*")
