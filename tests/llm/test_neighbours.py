"""Tests that approximate nearest neighbour search over learned partitions has high recall and exact scores."""

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows
from tidemark.llm.learned_partitions import partition_graph, build_knn_graph
from tidemark.llm.neighbours import build_index, measure_recall_by_probes, search
from tidemark.runtime import create_local_df

_RANDOM = np.random.default_rng(1)
POINTS = _RANDOM.normal(size=(24, 16))[np.arange(1_200) % 24] + 0.6 * _RANDOM.normal(
    size=(1_200, 16)
)
UNIT_VECTORS = POINTS / np.linalg.norm(POINTS, axis=1, keepdims=True)


def make_vectors(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def brute_force_neighbours(query_ids):
    similarities = UNIT_VECTORS @ UNIT_VECTORS.T - 9 * np.eye(len(UNIT_VECTORS))
    top_k = {
        query_id: np.argsort(-similarities[query_id])[:5] for query_id in query_ids
    }
    return [
        (query_id, rank, vec_id, similarities[query_id, vec_id])
        for query_id in top_k
        for rank, vec_id in enumerate(top_k[query_id], 1)
    ]


@pytest.fixture(scope="module")
def points(spark):
    return make_vectors(spark, enumerate(POINTS.tolist()))


@pytest.fixture(scope="module")
def index(points):
    return build_index(points, sample_rows=600)


def test_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(UNIT_VECTORS, 11)
    partition_ids = partition_graph(UNIT_VECTORS, graph, 7)
    assert (
        np.ptp(np.bincount(partition_ids)) <= 1
        and np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.2
    )


def test_recall_against_brute_force_is_high_with_few_probes(points, index):
    queries_df = points.where("vec_id % 10 = 0")
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(range(0, 1_200, 10))
    }
    assert len(
        expected
        & set(collect_sorted_rows(search(index, queries_df), "query_id", "vec_id"))
    ) >= 0.95 * len(expected)
    assert (
        index.sizes.sum() == 1_200
        and measure_recall_by_probes(index, queries_df, 5)[len(index.sizes) // 4]
        >= 0.95
    )


def test_probing_all_partitions_with_small_tiles_is_exact(points, index):
    actual = collect_sorted_rows(
        search(
            index, points.where("vec_id < 60"), probes=len(index.sizes), tile_rows=40
        )
    )
    assert np.array(actual) == pytest.approx(
        np.array(brute_force_neighbours(range(60))), abs=1e-12
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *[(vec_id, [3.0, 4.0]) for vec_id in range(20, 60)] * 2,
    ]
    df = make_vectors(spark, [*rows, (10, [1e300, 0.0])])
    actual = collect_sorted_rows(
        search(
            build_index(df),
            df.where("vec_id IS NULL OR vec_id <= 20 OR vec_id = 59"),
            count=2,
        )
    )
    assert actual == [
        (10, 1, 20, 0.6),
        (10, 2, 21, 0.6),
        (20, 1, 21, 1),
        (20, 2, 22, 1),
        (59, 1, 20, 1),
        (59, 2, 21, 1),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [1.0]), (2, [-2.0])], [(1, 1, 2, -1), (2, 1, 1, -1)])],
)
def test_handles_fewer_candidates_than_requested(spark, rows, expected):
    assert (
        collect_sorted_rows(
            search(build_index(make_vectors(spark, rows)), make_vectors(spark, rows))
        )
        == expected
    )
