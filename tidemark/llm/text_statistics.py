"""Language-independent statistics that distinguish prose from lists, markup, all-caps text and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tidemark.llm.batches import apply_to_slices, find_run_starts, to_struct_array
from tidemark.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    PUNCTUATION,
    SYMBOL,
    CharacterBatch,
    mix64,
    compute_rolling_hashes,
)

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "closed_line_share",
)

# Words up to this length are mostly function words in any space-delimited language.
_SHORT_WORD_LENGTH = 3
# Long texts naturally repeat most words, so repeats are only counted within segments of this many words.
_SEGMENT_WORDS = 128
_TEXT_INDEX_BITS = 16


def _compute_repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate token ratio and the relative frequency of its most common token."""
    keys = np.sort(
        (text_indices.astype(np.uint64) << (64 - _TEXT_INDEX_BITS))
        | (hashes >> _TEXT_INDEX_BITS)
    )
    run_starts = find_run_starts(keys)
    run_text_indices = (keys[run_starts] >> (64 - _TEXT_INDEX_BITS)).astype(np.intp)
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, np.diff(run_starts, append=len(keys)))
    totals = np.bincount(text_indices, minlength=texts)
    return _safe_ratio(
        totals - np.bincount(run_text_indices, minlength=texts), totals
    ), _safe_ratio(max_counts, totals)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
    characters = CharacterBatch(texts)
    num_texts = len(texts)
    words = characters.words()
    lines = characters.lines()
    class_counts = characters.histograms(characters.kinds, CAPITAL + 1).T
    text_lengths = np.diff(characters.bounds) - 1
    letter_counts = class_counts[LETTER] + class_counts[CAPITAL]
    word_lengths = words.ends - words.starts
    ends_with_punctuation = characters.kinds[lines.ends - 1] == PUNCTUATION

    segment_ids = (
        np.arange(len(word_lengths)) - words.bounds[words.owners]
    ) // _SEGMENT_WORDS
    segment_word_hashes = mix64(words.hashes + segment_ids.view(np.uint64))
    in_same_text = words.owners[2:] == words.owners[:-2]
    trigrams = compute_rolling_hashes(words.hashes, 3)[in_same_text]
    return to_struct_array(
        words=words.counts.astype(np.float64),
        word_length=_safe_ratio(
            np.bincount(words.owners, word_lengths, num_texts), words.counts
        ),
        line_length=_safe_ratio(text_lengths, lines.counts),
        letter_share=_safe_ratio(letter_counts, text_lengths),
        capital_share=_safe_ratio(class_counts[CAPITAL], letter_counts),
        digit_share=_safe_ratio(class_counts[DIGIT], text_lengths),
        punctuation_share=_safe_ratio(class_counts[PUNCTUATION], text_lengths),
        symbol_share=_safe_ratio(class_counts[SYMBOL], text_lengths),
        short_word_share=_safe_ratio(
            np.bincount(words.owners, word_lengths <= _SHORT_WORD_LENGTH, num_texts),
            words.counts,
        ),
        top_word_share=_compute_repetition_ratios(
            words.hashes, words.owners, num_texts
        )[1],
        repeated_word_share=_compute_repetition_ratios(
            segment_word_hashes, words.owners, num_texts
        )[0],
        repeated_trigram_share=_compute_repetition_ratios(
            trigrams, words.owners[2:][in_same_text], num_texts
        )[0],
        repeated_line_share=_compute_repetition_ratios(
            lines.hashes, lines.owners, num_texts
        )[0],
        closed_line_share=_safe_ratio(
            np.bincount(lines.owners, ends_with_punctuation, num_texts), lines.counts
        ),
    )


def compute_text_statistics(text: Column) -> Column:
    """Compute a struct of ``STATISTICS`` for a non-null text column. All values are zero for empty text."""
    return apply_to_slices(
        _compute_batch_statistics,
        ", ".join(f"{name} DOUBLE" for name in STATISTICS),
        text,
    )
