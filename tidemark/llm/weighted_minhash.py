"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), and weighted Jaccard similarity.

The probability that two weighted sets produce the same sample equals their weighted Jaccard similarity.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from tidemark.llm.characters import mix64

_TABLE_BITS = 11
_ELEMENT_BATCH_SIZE = 512


class WeightedSet(NamedTuple):
    """Distinct 64-bit hashes in ascending order, each with a positive weight."""

    elements: np.ndarray
    weights: np.ndarray


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of element-wise maximum weights."""
    indices = np.minimum(
        right.elements.searchsorted(left.elements), len(right.elements) - 1
    )
    intersection = np.minimum(left.weights, right.weights[indices]) @ (
        right.elements[indices] == left.elements
    )
    return float(
        intersection / (left.weights.sum() + right.weights.sum() - intersection)
    )


@cache
def _random_tables(samples: int) -> tuple[np.ndarray, ...]:
    """Build one Gamma(2), one uniform and two exponential lookup tables, deterministic across machines.

    Each table is indexed by different bits of an element's hash. This replaces seeding a generator per element
    and sample, at the cost of a row copy.
    """
    counters = np.arange(
        1, 5 * (samples << _TABLE_BITS) + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    uniform = ((mix64(counters) >> 12) + 0.5).reshape(5, -1, samples) / 2.0**52
    tables = (
        -np.log(uniform[0] * uniform[1]),
        uniform[2],
        -np.log(uniform[3]),
        -np.log(uniform[4]),
    )
    return tuple(table.astype(np.float32) for table in tables)


def consistent_samples(weighted_set: WeightedSet, samples: int) -> np.ndarray:
    """Return a signature of ``samples`` hashes, each combining the sampled element and its quantized log weight."""
    tables = _random_tables(samples)
    sample_indices = np.arange(samples)
    min_log_ranks = np.full(samples, np.inf, np.float32)
    signature = np.zeros(samples, np.uint64)
    for start in range(0, len(weighted_set.elements), _ELEMENT_BATCH_SIZE):
        elements, weights = (
            values[start : start + _ELEMENT_BATCH_SIZE] for values in weighted_set
        )
        rows = (
            elements.view(np.int64) >> _TABLE_BITS * np.arange(len(tables))[:, None]
        ) & ((1 << _TABLE_BITS) - 1)
        bin_width, bin_offset, exp1, exp2 = (
            table.take(indices, axis=0) for table, indices in zip(tables, rows)
        )
        bins = np.floor(
            np.log(weights, dtype=np.float32)[:, None] / bin_width + bin_offset
        )
        log_ranks = np.log(exp1 + exp2) - bin_width * (bins - bin_offset + 1)
        best = log_ranks.argmin(axis=0)
        improved = log_ranks[best, sample_indices] < min_log_ranks
        min_log_ranks[improved] = log_ranks[best, sample_indices][improved]
        signature[improved] = (
            elements[best] + bins[best, sample_indices].astype(np.int64).view(np.uint64)
        )[improved]
    return signature


def band_keys(
    weighted_set: WeightedSet, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one signed LSH key per band. Two sets share a key if all their samples in that band match."""
    signature = consistent_samples(weighted_set, num_bands * rows_per_band)
    positional_hashes = mix64(
        mix64(signature) + np.arange(len(signature), dtype=np.uint64)
    )
    return (
        positional_hashes.reshape(num_bands, rows_per_band).sum(axis=1).view(np.int64)
    )
