"""Tests for PII detection by regex, checksum and context. All addresses, numbers and secrets here are synthetic."""

import re
from random import Random

import pytest

from tests.llm.corpus import collect_by_id, documents
from tests.support import collect_sorted_rows
from tidemark.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    redact_personal_data,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_values = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        12 <= len(luhn_values) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_values) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_rules(spark):
    fragments = [
        *"@.. -+(_é😀\n",
        "a",
        "b.c",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 1234567",
    ]
    fragments += ["x" * 40, "0" * 40, "u@v.w"]
    texts = {
        seed: "".join(Random(seed).choices(fragments, k=14)) for seed in range(1_500)
    }
    spans_by_id = collect_by_id(
        find_personal_data(documents(spark, texts.items())), "spans"
    )
    base_spans = {
        seed: [span[:3] for span in spans if span.kind in BASE_KINDS]
        for seed, spans in spans_by_id.items()
    }
    assert base_spans == {
        seed: find_reference_spans(text) for seed, text in texts.items()
    }
    assert {span[0] for spans in base_spans.values() for span in spans} == set(
        BASE_KINDS
    )


def test_redaction_validates_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay GB83 WEST 1234 5698 7654 32 now": "pay GB83 WEST 1234 5698 7654 32 now",
        "BE68 5390 0754 7034 EUR": "[IBAN] EUR",
        "SSN 123-45-6789": "SSN [US_SSN]",
        "part 123-45-6789": "part 123-45-6789",
        "SSN 666-45-6789": "SSN 666-45-6789",
        "routing 123456780, routing 123456781": "routing [US_ROUTING], routing 123456781",
        "NHS 943 476 5919": "NHS [UK_NHS]",
        "call (202) 555-0143": "call [LOCAL_PHONE]",
        "password=tr0ub4dor&3; token: something": "password=[SECRET]; token: something",
        "😀 +1.2.3.4@host.test and 10.0.0.1": "😀 [EMAIL] and [IP]",
    }
    redacted = collect_by_id(
        redact_personal_data(documents(spark, enumerate(expected))), "text"
    )
    assert [redacted[doc_id] for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_context_adjusts_score_without_dropping_base_span(spark):
    docs = documents(
        spark, enumerate(["host 1.2.3.4", "at 1.2.3.4", "version 1.2.3.4"])
    )
    assert collect_by_id(find_personal_data(docs), "spans[0].score") == pytest.approx(
        {0: 0.95, 1: 0.6, 2: 0.35}
    )


def test_handles_edge_case_rows_and_long_character_runs(spark):
    long_text = "a" * 300_000 + " " + "1" * 300_000 + " a@b.cc 1.1.1.1"
    docs = documents(
        spark, [(1, None), (2, ""), (3, long_text), (None, "a@b.cc"), (None, "a@b.cc")]
    )
    actual = collect_sorted_rows(find_personal_data(docs), "doc_id", "spans.start")
    assert actual == [
        (None, [0]),
        (None, [0]),
        (1, []),
        (2, []),
        (3, [600_002, 600_009]),
    ]
    assert collect_by_id(redact_personal_data(docs.where("doc_id < 3")), "text") == {
        1: None,
        2: "",
    }
    assert find_personal_data(documents(spark, [])).collect() == []
