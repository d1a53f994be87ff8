"""Detect licence notices using conditional compression.

A text block containing a notice compresses much better when the compressor is primed with that notice. Each candidate
block is compressed with each template as a raw Zstandard dictionary, and the templates are ranked by bytes saved.
Compression cannot distinguish version 2 from version 3, and the small saving from a one-line notice can be masked by
the surrounding text. Every template that passes a vocabulary prefilter is therefore verified word by word, in rank
order, regardless of how few bytes it saves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.llm.batches import apply_to_slices, sanitize_text
from tidemark.llm.license_templates import (
    DISTINGUISHING_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

# The words around a keyword form a candidate block. Every template word must be within _MARGIN_WORDS of a keyword.
KEYWORD_PATTERN = (
    "licen[cs]|copyright|rights|permission|redistribut|domain|creative|cc0|cc[ -]by"
)
_MARGIN_WORDS = 45

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SPELLINGS = {"licence": "license", "licenced": "licensed"}
_COMPRESSION_LEVEL = 12
# A template matches if no distinguishing word differs and at most this fraction of the other words do.
_MAX_DIFFERENCE_RATIO = 0.15
_NEGATION_WINDOW = 3
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "reduction": pa.float64(),
        "differences": pa.list_(pa.string()),
    }
)


class Notice(NamedTuple):
    """A verified licence notice spanning code points ``start`` (inclusive) to ``end`` (exclusive)."""

    license: str
    start: int
    end: int
    reduction: float
    differences: list[str]


def _normalise_word(raw_word: str) -> str:
    return _SPELLINGS.get(word := raw_word.lower(), word)


def _is_distinguishing_word(words: Sequence[str], position: int) -> bool:
    """Return whether a word distinguishes between licences. Version and variant numbers do; list numbering does not."""
    word = words[position]
    context = words[max(position - 1, 0) : position + 2]
    identifies_variant = "." in word or not {"v", "version", "clause"}.isdisjoint(
        context
    )
    return word in DISTINGUISHING_WORDS or (word[0].isdigit() and identifies_variant)


class _CompiledTemplate:
    """A tokenised template and its dictionary compressor, used to score and verify candidate blocks."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ) -> None:
        self.license = template.license
        self.words = [
            _normalise_word(word) for word in _WORD_PATTERN.findall(template.text)
        ]
        self.allowed = int(_MAX_DIFFERENCE_RATIO * len(self.words))
        content = _encode_for_compression(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=dictionary
        ).compress
        self._most_saved = max(
            len(baseline_compressor.compress(content)) - len(self._compress(content)), 1
        )

    def reduction(self, block: bytes, baseline_size: int) -> float:
        """Return the bytes saved on ``block`` as a fraction of the bytes saved on the template itself."""
        return (baseline_size - len(self._compress(block))) / self._most_saved

    def is_possible(self, vocabulary: set[str]) -> bool:
        """Return whether a block's ``vocabulary`` covers enough template words. If not, ``confirm`` cannot succeed."""
        return sum(word not in vocabulary for word in self.words) <= self.allowed

    def confirm(self, words: Sequence[str]) -> tuple[int, int, list[str]] | None:
        """Return the matching span in ``words`` and its removed (-) and added (+) words, or None if there is no match."""
        template_anchor, text_anchor, _ = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).find_longest_match()
        offset = max(text_anchor - template_anchor - self.allowed, 0)
        window = words[
            offset : text_anchor - template_anchor + len(self.words) + self.allowed
        ]
        matches = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        if not matches:
            return None
        start = offset + matches[0].b
        end = offset + matches[-1].b + matches[-1].size
        removed = sorted(
            set(range(len(self.words))).difference(
                *[range(a, a + size) for a, _, size in matches]
            )
        )
        added = sorted(
            set(range(start, end)).difference(
                *[range(offset + b, offset + b + size) for _, b, size in matches]
            )
        )
        if (
            max(len(removed), len(added)) > self.allowed
            or any(
                _is_distinguishing_word(self.words, position) for position in removed
            )
            or any(
                not words[position] or _is_distinguishing_word(words, position)
                for position in added
            )
            or "not" in words[max(start - _NEGATION_WINDOW, 0) : start]
        ):
            return None
        return (
            start,
            end,
            [f"-{self.words[i]}" for i in removed] + [f"+{words[i]}" for i in added],
        )


class _Match(NamedTuple):
    """A verified template match spanning words ``first`` (inclusive) to ``last`` (exclusive) of a block."""

    first: int
    last: int
    differences: list[str]
    wording: _CompiledTemplate
    reduction: float


def _encode_for_compression(words: Sequence[str]) -> bytes:
    """Encode words as bytes, padded because the compressor does not search for matches at the end of its input."""
    return f" {' '.join(words)} ".encode() + bytes(range(8))


class _Scanner:
    """Scans texts for licence notices that match the given templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], cues: str) -> None:
        self._cues = re.compile(cues, re.IGNORECASE)
        self._plain = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        self._wordings = [
            _CompiledTemplate(template, self._plain) for template in templates
        ]
        self._reach = max(
            (len(template.words) + template.allowed for template in self._wordings),
            default=0,
        )

    def _notices_in(self, words: list[str]) -> Iterator[_Match]:
        """Yield the verified matches in a block, masking each one and re-ranking the templates on the remainder."""
        while True:
            block, vocabulary = _encode_for_compression(words), set(words)
            baseline_size = len(self._plain.compress(block))
            reductions = [
                (template.reduction(block, baseline_size), template)
                for template in self._wordings
            ]
            ranking = sorted(reductions, key=lambda entry: entry[0], reverse=True)
            candidates = [
                (reduction, template)
                for reduction, template in ranking
                if template.is_possible(vocabulary)
            ]
            results = [
                (template.confirm(words), template, reduction)
                for reduction, template in candidates
            ]
            matches = [
                _Match(*result, template, reduction)
                for result, template, reduction in results
                if result
            ]
            if not matches:
                return
            best_match = max(
                matches,
                key=lambda match: len(match.wording.words) - 2 * len(match.differences),
            )
            yield best_match
            words[best_match.first : best_match.last] = [""] * (
                best_match.last - best_match.first
            )
            if not self._cues.search(" ".join(words)):
                return

    def _blocks(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, cutoff)`` word offsets for the candidate blocks around keywords.

        A notice belongs to a block only if it starts before the cutoff. Long keyword clusters are split into blocks
        that overlap by the length of the longest template.
        """
        keyword_positions = np.flatnonzero(
            [
                bool(self._cues.search(f"{word} {next_word}"))
                for word, next_word in pairwise([*words, ""])
            ]
        )
        for cluster in filter(
            len,
            np.split(
                keyword_positions,
                np.flatnonzero(np.diff(keyword_positions) > 2 * _MARGIN_WORDS) + 1,
            ),
        ):
            start = max(int(cluster[0]) - _MARGIN_WORDS, 0)
            stop = int(cluster[-1]) + _MARGIN_WORDS
            for block_start in range(start, stop, 2 * self._reach):
                yield block_start, min(
                    block_start + 3 * self._reach, stop
                ), block_start + 2 * self._reach

    def scan(self, text: str) -> list[Notice]:
        """Return the licence notices in ``text``, sorted by start offset."""
        word_matches = list(_WORD_PATTERN.finditer(text))
        words = [_normalise_word(match[0]) for match in word_matches]
        notices = []
        for start, stop, cutoff in self._blocks(words):
            for (
                match_start,
                match_end,
                differences,
                template,
                reduction,
            ) in self._notices_in(words[start:stop]):
                if start + match_start < cutoff:
                    words[start + match_start : start + match_end] = [""] * (
                        match_end - match_start
                    )
                    span = (
                        word_matches[start + match_start].start(),
                        word_matches[start + match_end - 1].end(),
                    )
                    notices.append(
                        Notice(
                            template.license, *span, round(reduction, 3), differences
                        )
                    )
        return sorted(notices, key=lambda notice: notice.start)


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[LicenseTemplate, ...], cues: str) -> _Scanner:
    return _Scanner(templates, cues)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = KEYWORD_PATTERN,
) -> DataFrame:
    """Add a ``notices`` column to ``docs`` with the licence notices in each full text, sorted by start offset.

    Each notice has a ``license``, ``start`` and exclusive ``end`` offsets in code points, the ``reduction`` score used
    to rank its template (about 1 for a full copy, noisy for a short notice), and its word-level ``differences`` from
    the template. Matching ignores case, punctuation and line breaks. If several templates match the same words, the
    longest is reported. Rows are scanned independently, with no shuffle, and null or empty texts have no notices.
    Duplicate rows and null ids are preserved, an existing ``notices`` column is replaced, and empty input gives empty
    output.
    """
    if not (hashable_templates := tuple(templates)):
        raise ValueError("there are no templates to scan for")

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(hashable_templates, cues)
        keyword_mask = pc.match_substring_regex(
            texts, cues, ignore_case=True
        ).to_pylist()
        notices = [
            scanner.scan(text.as_py()) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        ]
        return pa.array(notices, pa.list_(_NOTICE_TYPE))

    return_type = from_arrow_type(pa.list_(_NOTICE_TYPE)).simpleString()
    return docs.withColumn(
        "notices", apply_to_slices(scan_batch, return_type, sanitize_text())
    )
