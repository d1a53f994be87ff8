"""Personal data (PII) detection and redaction using regex matching, checksum validation and context-word scoring."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidemark.llm import checksums
from tidemark.llm.batches import apply_to_slices, sanitize_text

_CONTEXT_CHARACTERS = 48
_SUPPORT, _DOUBT = 0.35, 0.25
# Words that lower the score because they suggest a nearby number identifies a thing rather than a person.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order placeholder release sample serial sku version".split()
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_SPAN_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    Attributes:
        pattern: regex whose leftmost non-overlapping matches are the candidates. A group named ``span`` narrows the
            reported range.
        confirm: validator that returns the valid prefix of a candidate, or an empty string if there is none.
        score: base score of a validated span, before context adjustments.
        context: space-separated words that raise the score if any appears nearby.
        run: the repeated character class at the start of the pattern. A long run of it that starts no match is
            skipped entirely, since retrying at each position would take quadratic time and find nothing.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], str]
    score: float
    context: str
    run: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the validated spans in ``text`` with their scores."""
        regex = re.compile(
            f"(?P<match>{self.pattern})" + (f"|{self.run}{{32,}}" if self.run else "")
        )
        group = "span" if "span" in regex.groupindex else "match"
        for match in regex.finditer(text):
            if match[group] and (valid_prefix := self.confirm(match[group])):
                start = match.start(group)
                end = match.start(group) + len(valid_prefix)
                yield Span(self.kind, start, end, self._score(text, start, end))

    def _score(self, text: str, start: int, end: int) -> float:
        context_window = f"{text[max(start - _CONTEXT_CHARACTERS, 0) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
        words = set(_WORD_PATTERN.findall(context_window.lower()))
        has_positive_context = not words.isdisjoint(self.context.split())
        has_negative_context = not words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                self.score
                + _SUPPORT * has_positive_context
                - _DOUBT * has_negative_context,
                1.0,
            ),
            2,
        )


def _make_validator(*checks: Callable[[str], bool]) -> Callable[[str], str]:
    return lambda written: written if all(check(written) for check in checks) else ""


def _make_digit_count_check(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return (
        lambda written: min_digits
        <= len(checksums.extract_digits(written))
        <= max_digits
    )


def _extract_valid_iban(written: str) -> str:
    """Return the longest valid IBAN prefix, since the pattern may also capture a trailing uppercase word."""
    while len(written.replace(" ", "")) >= 15:
        if checksums.passes_mod_97(written):
            return written
        written = written.rpartition(" ")[0]
    return ""


def _is_not_plain_word(written: str) -> bool:
    return not written.rstrip(".").isalpha()


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_SECRET_CONTEXT_WORDS = (
    "api apikey bearer credential key passwd password pwd secret token"
)

# Formats that are always reported as PII. Context adjusts the score but never suppresses a match.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _make_validator(),
        0.85,
        "contact correo courriel email mail mailto",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        _make_validator(checksums.is_ip_address),
        0.6,
        "address client host ip",
        run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        _make_validator(_make_digit_count_check(12, 19), checksums.passes_luhn),
        0.7,
        "amex card carte credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_validator(_make_digit_count_check(9, 15)),
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)

# Formats that are reported only if the score reaches the threshold. Those with a low base score need a context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _extract_valid_iban,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "us_ssn",
        r"\b[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b",
        _make_validator(checksums.is_social_security_number),
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "ca_sin",
        r"\b[0-9]{3}(?:[ -]?[0-9]{3}){2}\b",
        _make_validator(checksums.passes_luhn),
        0.3,
        "insurance sin",
    ),
    Recognizer(
        "uk_nhs",
        r"\b(?:[0-9]{3}[ -]?){2}[0-9]{4}\b",
        _make_validator(checksums.passes_mod_11),
        0.3,
        "nhs patient",
    ),
    Recognizer(
        "us_routing",
        r"\b[0-9]{9}\b",
        _make_validator(checksums.passes_routing_check),
        0.3,
        "aba routing",
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        _make_validator(),
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,255}|xox[abp]-[A-Za-z0-9-]{20,255})\b",
        _make_validator(),
        0.85,
        _SECRET_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"""(?i:api_?key|passwd|password|pwd|secret|token)["']? ?[:=] ?["']?(?P<span>[^\s"',;]{8,})""",
        _make_validator(_is_not_plain_word),
        0.5,
        _SECRET_CONTEXT_WORDS,
    ),
)


def _scan(texts: pa.Array, threshold: float) -> list[list[Span]]:
    """Return the PII spans in each text, sorted by start offset and then by recognizer order."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    row_cache: dict[int, tuple[str, np.ndarray]] = {}
    for recognizer in (*BASE_RECOGNIZERS, *EXTENDED_RECOGNIZERS):
        # Prefilter with Arrow's regex engine, which rejects most texts much faster than Python's would.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.pattern)
        ).to_pylist():
            if row not in row_cache:
                row_cache[row] = (text := texts[row].as_py()), np.zeros(len(text), bool)
            text, matched_mask = row_cache[row]
            for span in recognizer.spans(text):
                if span.kind in BASE_KINDS or (
                    span.score >= threshold
                    and not matched_mask[span.start : span.end].any()
                ):
                    spans_by_row[row].append(span)
                    matched_mask[span.start : span.end] = True
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _spans(texts: pa.Array, threshold: float) -> pa.Array:
    return pa.array(_scan(texts, threshold), _SPAN_TYPE)


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _redact_batch(texts: pa.Array, threshold: float) -> pa.Array:
    return pa.array(
        list(map(_redact, texts.to_pylist(), _scan(texts, threshold))), pa.string()
    )


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. ``BASE_KINDS`` spans are always reported and
    may overlap each other; those with the same start follow ``BASE_KINDS`` order. Other spans must score at least
    ``threshold`` and not overlap a previously detected span. Each text is scanned in full, independently and in linear
    time. Null and empty texts have no spans. Duplicate rows and null ids are preserved, an existing ``spans`` column
    is overwritten, and empty input returns no rows.
    """
    data_type = "ARRAY<STRUCT<kind STRING, start INT, end INT, score DOUBLE>>"
    return docs.withColumn(
        "spans",
        apply_to_slices(
            partial(_spans, threshold=threshold), data_type, sanitize_text()
        ),
    )


def redact_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, labelled with the first span's kind. Null texts stay null.
    """
    redacted = apply_to_slices(
        partial(_redact_batch, threshold=threshold), "STRING", sanitize_text()
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
