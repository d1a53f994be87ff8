"""Learned partitions of a vector space (Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions", 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small classifier is then trained
to predict the partitions of a vector's neighbours, which generalises the partitioning to the whole space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemark.llm.learning import Adam, softmax

_NUM_NEIGHBOURS = 10
_BLOCK_ROWS = 256
_SMOOTHING_STEPS, _SWAP_STEPS = 30, 12
_HIDDEN = 128
_EPOCHS = 20
_LEAST_STEPS = 150
_LEARNING_RATE = 0.01


def build_knn_graph(unit_vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest neighbours, including itself unless it has ``k`` duplicates."""
    similarity_blocks = (
        unit_vectors[start : start + _BLOCK_ROWS] @ unit_vectors.T
        for start in range(0, len(unit_vectors), _BLOCK_ROWS)
    )
    return np.concatenate(
        [
            np.argpartition(block, -k, axis=1)[:, -k:].copy()
            for block in similarity_blocks
        ]
    )


def _bisect(
    edges: np.ndarray, initial_embedding: np.ndarray, left_size: int
) -> np.ndarray:
    """Bisect a graph with a small edge cut, leaving ``left_size`` nodes on the left. Return the right-side mask.

    Repeatedly averaging ``initial_embedding`` over neighbours approximates the Fiedler vector, whose sort order gives
    the initial cut. The cut is then refined by swapping node pairs with a positive gain, which preserves the balance.
    """
    (src, dst), num_nodes = edges, len(initial_embedding)
    degrees = np.bincount(src, minlength=num_nodes) + 1
    embedding = initial_embedding
    for _ in range(_SMOOTHING_STEPS):
        embedding = (embedding + np.bincount(src, embedding[dst], num_nodes)) / degrees
    is_right = np.ones(num_nodes, bool)
    is_right[np.argsort(embedding, kind="stable")[:left_size]] = False
    for _ in range(_SWAP_STEPS):
        gains = np.bincount(
            src, np.where(is_right[src] == is_right[dst], -1, 1), num_nodes
        )
        nodes_by_gain = np.argsort(-gains, kind="stable")
        pairs = np.array(
            [
                nodes_by_gain[is_right[nodes_by_gain] == side][
                    : min(left_size, num_nodes - left_size)
                ]
                for side in (False, True)
            ]
        )
        # Swap only the top half of the improving pairs per step, since swapping neighbours together cancels the gain.
        is_right[
            pairs[:, : (np.count_nonzero(gains[pairs].sum(axis=0) > 0) + 1) // 2]
        ] ^= True
    return is_right


def partition_graph(
    unit_vectors: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each node to a partition by recursive bisection. Partition sizes differ by at most one."""
    rng = np.random.default_rng(0)
    partition_ids = np.zeros(len(unit_vectors), np.intp)
    directed_edges = np.array(
        [np.repeat(np.arange(len(unit_vectors)), graph.shape[1]), graph.ravel()]
    )
    directed_edges = directed_edges[:, directed_edges[0] != directed_edges[1]]
    stack = [
        (
            np.arange(len(unit_vectors)),
            np.hstack([directed_edges, directed_edges[::-1]]),
            0,
            num_partitions,
        )
    ]
    while stack:
        nodes, edges, first_id, count = stack.pop()
        partition_ids[nodes] = first_id
        if count > 1:
            left_count = count // 2
            is_right = _bisect(
                edges,
                unit_vectors[nodes] @ rng.normal(size=unit_vectors.shape[1]),
                len(nodes) * left_count // count,
            )
            for side_mask, side_first_id, side_count in (
                (~is_right, first_id, left_count),
                (is_right, first_id + left_count, count - left_count),
            ):
                subgraph_edges = (np.cumsum(side_mask) - 1)[
                    edges[:, side_mask[edges].all(axis=0)]
                ]
                stack.append(
                    (nodes[side_mask], subgraph_edges, side_first_id, side_count)
                )
    return partition_ids


@dataclass(frozen=True)
class PartitionRouter:
    """A single-hidden-layer classifier that maps unit vectors to partitions."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    def hidden(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the ReLU activations of the hidden layer."""
        return np.maximum(unit_vectors @ self.inner + self.inner_bias, 0)

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Score each partition for each vector. Higher-scoring partitions are more likely to contain its neighbours."""
        return self.hidden(unit_vectors) @ self.outer + self.outer_bias


def train_router(sample: np.ndarray, num_partitions: int) -> PartitionRouter:
    """Partition the k-NN graph of sampled unit vectors and train a router to predict their neighbours' partitions."""
    rng = np.random.default_rng(0)
    unit_vectors = sample.astype(np.float32)
    shapes = (
        (unit_vectors.shape[1], _HIDDEN),
        _HIDDEN,
        (_HIDDEN, num_partitions),
        num_partitions,
    )
    weights = [np.zeros(shape, np.float32) for shape in shapes]
    weights[0][:] = rng.normal(size=shapes[0])
    router = PartitionRouter(*weights)
    if num_partitions == 1:
        return router

    graph = build_knn_graph(unit_vectors, min(_NUM_NEIGHBOURS + 1, len(unit_vectors)))
    neighbour_partitions = partition_graph(unit_vectors, graph, num_partitions)[graph]
    optimiser = Adam(weights, _LEARNING_RATE)
    num_steps = max(_EPOCHS * len(unit_vectors) // _BLOCK_ROWS, _LEAST_STEPS)
    for step in range(num_steps):
        batch_indices = rng.integers(len(unit_vectors), size=_BLOCK_ROWS)
        hidden = router.hidden(unit_vectors[batch_indices])
        logit_grads = softmax(hidden @ router.outer + router.outer_bias, axis=1)
        np.subtract.at(
            logit_grads,
            (
                np.arange(len(batch_indices))[:, None],
                neighbour_partitions[batch_indices],
            ),
            1 / graph.shape[1],
        )
        hidden_grads = logit_grads @ router.outer.T * (hidden > 0)
        optimiser.rate = _LEARNING_RATE * (1 - step / num_steps)
        optimiser.step(
            [
                unit_vectors[batch_indices].T @ hidden_grads,
                hidden_grads.sum(axis=0),
                hidden.T @ logit_grads,
                logit_grads.sum(axis=0),
            ]
        )
    return router
