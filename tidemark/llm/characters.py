"""Vectorized splitting and hashing of words and lines, on a batch of texts stored as one array of code points."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import offsets

# Character classes. Order matters: values >= DIGIT are word characters, and values >= LETTER are letters.
SPACE, SYMBOL, PUNCTUATION, DIGIT, MARK, LETTER, CAPITAL = range(7)

# Punctuation used in ordinary prose. Other characters, such as # or |, are classified as symbols.
_PROSE_PUNCTUATION = ".,;:!?'\"()-¿¡«»‘’“”„–—…、。，！？"
# Unicode assigns no letter, digit or space beyond this code point.
_ASSIGNED_CODE_POINT_LIMIT = 0x33480
_HASH_BASE = 0x9E3779B97F4A7C15


def _kind(character: str) -> int:
    if character.isspace():
        return SPACE
    if character in _PROSE_PUNCTUATION:
        return PUNCTUATION
    category = unicodedata.category(character)
    return (
        CAPITAL
        if category == "Lu"
        else {"L": LETTER, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
    )


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and lowercase form of every code point."""
    classes = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    classes[:_ASSIGNED_CODE_POINT_LIMIT] = [
        _kind(chr(code)) for code in range(_ASSIGNED_CODE_POINT_LIMIT)
    ]
    uppercase_codes = np.flatnonzero(classes == CAPITAL)
    lower[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return classes, lower


@lru_cache(maxsize=2)
def _compute_hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``2 ** bits`` powers of the hash base and of its inverse, modulo ``2 ** 64``."""
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit integers, so each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``size`` unsigned integers."""
    num_windows = max(len(values) - size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(size):
        hashes += values[shift : shift + num_windows]
        hashes *= np.uint64(_HASH_BASE)
    return mix64(hashes)


@dataclass(frozen=True)
class Tokens:
    """Character spans, such as words or lines, in text order.

    Attributes:
        starts, ends: each token's character offsets in the batch.
        hashes: a 64-bit hash of each lowercased token.
        bounds: the tokens of text ``i`` are at indices ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class CharacterBatch:
    """The concatenated code points of several texts, each followed by a newline so that no token spans two texts.

    Attributes:
        codes: the lowercased code points.
        kinds: the character class of each code point before lowercasing.
        bounds: the start offset of each text, followed by the total length.
    """

    def __init__(self, texts: pa.Array | list[str]) -> None:
        strings = texts if isinstance(texts, list) else texts.to_pylist()
        code_points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        classes, lower = _tables()
        self.codes = lower.take(code_points)
        self.kinds = classes.take(code_points)
        self.bounds = offsets(np.array([len(text) + 1 for text in strings], np.int64))

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = _compute_hash_powers(
            max(20, len(self.codes).bit_length())
        )
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.codes * powers[: len(self.codes)], out=sums[1:])
        return sums, inverse_powers

    def runs(self, labels: np.ndarray) -> Tokens:
        """Return the maximal runs of characters with the same nonzero label. Newlines must be labelled zero."""
        boundaries = np.flatnonzero(
            labels != np.concatenate([np.zeros(1, labels.dtype), labels[:-1]])
        )
        start_indices = np.flatnonzero(labels[boundaries])
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        sums, inverse_powers = self._prefix_sums
        hashes = mix64((sums[ends] - sums[starts]) * inverse_powers[starts])
        return Tokens(starts, ends, hashes, np.searchsorted(starts, self.bounds))

    def words(self) -> Tokens:
        """Return the words, defined as runs of letters, combining marks and digits."""
        return self.runs(self.kinds >= DIGIT)

    def lines(self) -> Tokens:
        """Return the non-empty lines."""
        return self.runs((self.codes != ord("\n")) & (self.codes != ord("\r")))

    def histograms(self, classes: np.ndarray, size: int) -> np.ndarray:
        """Count the occurrences of each of ``size`` classes per text, given one class per character."""
        num_texts = len(self.bounds) - 1
        bin_indices = np.repeat(np.arange(num_texts) * size, np.diff(self.bounds))
        bin_indices += classes
        return np.bincount(bin_indices, minlength=num_texts * size).reshape(
            num_texts, size
        )
