"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and also computes the
longest common prefix (LCP) array, as in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm"
(2017). It reads only the transforms, never compares suffixes, and preserves the order within each shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tidemark.llm.batches import offsets

# Limited so that three ranks and a position in a shard, including its sentinel, fit in one 64-bit sort key.
MAX_SHARD_BYTES = (1 << 16) - 1
# The merge likewise packs five symbols and a row index into one 64-bit sort key.
_STRIDE, _ROW_BITS = 5, 24


class BurrowsWheelerTransform(NamedTuple):
    """A shard's sorted rotations: the start offset of each (the suffix array) and its preceding symbol (the BWT)."""

    starts: np.ndarray
    symbols: np.ndarray


def transform(shard: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of UTF-8 bytes by prefix tripling. Symbols are bytes plus one, and zero is the end sentinel."""
    if len(shard) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    symbols = np.append(shard + 1, np.uint8(0))
    size, depth = len(symbols), 1
    ranks = np.zeros(3 * size, np.uint64)
    positions = np.arange(size, dtype=np.uint64)
    ranks[:size] = symbols
    while True:
        keys = (
            ranks[:size] << 48
            | ranks[depth:][:size] << 32
            | ranks[2 * depth :][:size] << 16
            | positions
        )
        keys.sort()
        suffix_array = (keys & 0xFFFF).view(np.int64)
        is_new_rank = (keys[1:] ^ keys[:-1]) > 0xFFFF
        if is_new_rank.all():
            return BurrowsWheelerTransform(suffix_array, symbols[suffix_array - 1])
        ranks[suffix_array[1:]] = np.cumsum(is_new_rank)
        depth *= 3


def _compute_lf_mapping(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Return the last-to-first (LF) mapping: for each row, the row in the same shard that starts one symbol earlier."""
    bounds = offsets(np.array([len(symbols) for symbols in transforms]))
    fl_map = np.concatenate(
        [
            start + np.argsort(symbols, kind="stable")
            for start, symbols in zip(bounds, transforms)
        ]
    )
    lf_map = np.empty_like(fl_map)
    lf_map[fl_map] = np.arange(len(fl_map))
    return lf_map


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``. Ranges run in descending order to avoid scanning the gaps."""
    order = np.argsort(-starts)
    minima = np.empty(len(starts), values.dtype)
    minima[order] = np.minimum.reduceat(
        values, np.column_stack([starts[order], ends[order]]).ravel()
    )[::2]
    return minima


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several transforms so that their rotations are sorted by the first ``depth`` symbols.

    Rows are numbered consecutively across all transforms. Returns the row indices in merged order and the LCP array:
    the length of the prefix each row shares with the previous one, capped at ``depth``.

    Given an interleave sorted by ``h`` symbols, a stable sort of its rows by their preceding symbols yields one sorted
    by a longer prefix. Rows that are still tied form a block. Each LCP value is computed once, in the iteration that
    puts a block boundary between two adjacent rows. Each iteration sorts by five preceding symbols at once.
    """
    symbols = np.concatenate(transforms)
    lf_map = _compute_lf_mapping(transforms)
    size = len(symbols)
    if size >> _ROW_BITS:
        raise ValueError(f"a merge holds fewer than {1 << _ROW_BITS} rows")
    positions = np.arange(size, dtype=np.uint64)
    grams = np.zeros(size, np.uint64)
    strided_lf = np.arange(size)
    for distance in range(_STRIDE):
        grams |= symbols.take(strided_lf).astype(np.uint64) << (
            _ROW_BITS + 8 * distance
        )
        strided_lf = lf_map.take(strided_lf)

    sorted_grams = np.sort(grams)
    diff_bits = sorted_grams[1:] ^ sorted_grams[:-1]
    lcp = np.full(size + 1, depth + _STRIDE, np.int32)
    boundaries = np.flatnonzero(diff_bits)
    lcp[0], lcp[boundaries + 1] = 0, sum(
        diff_bits[boundaries] >> (64 - 8 * n) == 0 for n in range(1, _STRIDE)
    )
    is_tied = diff_bits == 0
    interleave = np.arange(size)
    block_ids = np.zeros(size, np.int32)
    for _ in range(0, depth, _STRIDE):
        keys = grams.take(interleave) | positions
        keys.sort()
        order = (keys & ((1 << _ROW_BITS) - 1)).view(np.int64)
        interleave = strided_lf.take(interleave).take(order)
        source_blocks = block_ids.take(order)
        boundaries = np.flatnonzero(is_tied & (source_blocks[1:] != source_blocks[:-1]))
        lcp[boundaries + 1] = _STRIDE + _range_minimum(
            lcp, order[boundaries] + 1, order[boundaries + 1] + 1
        )
        is_tied[boundaries] = False
        if not is_tied.any():
            break
        np.cumsum(~is_tied, out=block_ids[1:])
    return interleave, np.minimum(lcp[:size], depth)
