"""Anchors (minimizers): a fingerprint for each sliding window of a text that depends only on the window's bytes.

Identical windows get the same anchor, so it can serve as a partition key without missing any duplicates. Adjacent
windows usually share an anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so there are few anchors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import offsets, find_run_starts
from tidemark.llm.characters import mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Periodic text has one anchor throughout. Its runs are still split at multiples of this, so they are identical.
_MAX_RUN_LENGTH = 256


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, in text order.

    Attributes:
        rows: the index of the text that contains each run.
        starts: the offset of the run's first window within that text.
        windows: the number of windows in the run.
        anchors: the hash of the minimizer shared by those windows.
        occurrences: the number of distinct positions at which that minimizer was selected.
    """

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    parts = texts.cast(pa.binary()).to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8), offsets(
        np.fromiter(map(len, parts), np.int64, len(parts))
    )


def find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window: int, size: int
) -> AnchorRuns:
    """Group each text's ``window``-byte windows into runs by minimizer, the lowest-ranked ``size``-byte substring."""
    if len(data) < window:
        return AnchorRuns(*np.zeros((5, 0), np.int64))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=1) << np.uint64(
        8 * max(8 - size, 0)
    )
    num_grams = len(data) - size + 1
    grams_per_window = window - size + 1
    covered = 1
    minima = (words[:num_grams] * _HASH_MULTIPLIER) & ~np.uint64(
        0xFFFFFFFF
    ) | np.arange(num_grams, dtype=np.uint64)
    while step := min(covered, grams_per_window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    is_start = np.concatenate([[True], minima[1:] != minima[:-1]])
    edges = np.concatenate([bounds, bounds - window + 1])
    is_start[edges[(edges >= 0) & (edges < len(minima))]] = True
    run_starts = np.flatnonzero(is_start)
    windows = np.diff(run_starts, append=len(minima))
    rows = np.searchsorted(bounds, run_starts, side="right") - 1
    in_bounds = run_starts + window <= bounds[rows + 1]
    run_starts = run_starts[in_bounds]
    windows = windows[in_bounds]
    rows = rows[in_bounds]

    anchor_starts = (minima[run_starts] & 0xFFFFFFFF).view(np.int64)
    anchors = np.zeros(len(run_starts), np.uint64)
    for shift in sorted({*range(0, size - 8, 8), max(size - 8, 0)}):
        anchors = mix64(anchors + words[anchor_starts + shift])
    starts = run_starts - bounds[rows]
    runs = find_run_starts(anchors, rows, starts // _MAX_RUN_LENGTH)
    occurrences = np.diff(runs, append=len(rows))
    return AnchorRuns(
        rows[runs],
        starts[runs],
        np.add.reduceat(windows, runs),
        anchors[runs].view(np.int64),
        occurrences,
    )
