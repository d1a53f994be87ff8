"""Test the jobs against pure-Python references on the sample corpus plus edge-case rows with synthetic PII."""

import os
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from tests.llm.corpus import generate_prose
from tidemark.llm import jobs

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " \n\t ",
        "123 !!",
        "\0 ▁ \ufeff  two  spaces ",
        "é" * 99,
        "😀ab" * 70,
        "😀ab" * 70,
        generate_prose(1, 30_000),
    ],
    "😀 a@b.c@d.e 1.2.3.4.5 256.1.1.1 001.002.003.0004 +4111 1111 1111 1111 +1 (555) 010-0199 4111111111111111@x.org",
    f"{'a' * 50} {'b' * 50}@example.org {'1' * 40}.2.3.4 {'0' * 40}.2.3.4",
]
EDGE_CASE_VECTORS = [
    None,
    [0.0] * 64,
    [float("nan")] * 64,
    [None] * 64,
    [float("inf")] * 64,
    *[[1.0] * 64] * 8,
]


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def extract_digits(written):
    return [int(character) for character in written if character.isdigit()]


def is_card(written):
    luhn_digits = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(written)))
    )
    return (
        12 <= len(extract_digits(written)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda written: max(map(int, written.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda written: 9 <= len(extract_digits(written)) <= 15,
    ),
}


def append_rows(table, key_col, value_col, values):
    """Return the table with one row appended per value, using new ids that are divisible by 50."""
    new_rows = [
        {key_col: 1_000_000 + 50 * i, value_col: value}
        for i, value in enumerate(values)
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(new_rows, table.schema)])


def column_by_key(table, key_col, value_col):
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


@pytest.fixture(scope="module")
def tables(data_root):
    table_names = "documents", "embeddings", "labels", "benchmark"
    sample_tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        for name in table_names
    }
    return sample_tables | {
        "documents": append_rows(
            sample_tables["documents"], "doc_id", "text", EDGE_CASE_TEXTS
        ),
        "embeddings": append_rows(
            sample_tables["embeddings"], "vec_id", "embedding", EDGE_CASE_VECTORS
        ),
    }


@pytest.fixture(scope="module")
def texts(tables):
    return {
        doc_id: text or ""
        for doc_id, text in sorted(
            column_by_key(tables["documents"], "doc_id", "text").items()
        )
    }


@pytest.fixture(scope="module")
def results(spark, tables, tmp_path_factory):
    """Run the jobs concurrently and map each job to a future of its collected rows."""
    corpus_dir = tmp_path_factory.mktemp("sample")
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    jobs_under_test = [
        *(
            jobs.repeat_removal,
            jobs.nearest_neighbours,
            jobs.benchmark_contamination,
            jobs.quality_scores,
        ),
        *(
            jobs.language_predictions,
            jobs.personal_data_spans,
            jobs.token_round_trips,
            jobs.license_notices,
        ),
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                lambda job_fn: job_fn(spark, str(corpus_dir)).collect(), job
            )
            for job in jobs_under_test
        }


@pytest.fixture
def per_document(results, texts):
    """Return a function that keys a job's rows by ``doc_id``, after asserting exactly one row per document."""

    def get_rows_by_id(job):
        rows = results[job].result()
        assert sorted(row.doc_id for row in rows) == list(texts)
        return {row.doc_id: row for row in rows}

    return get_rows_by_id


def test_quality_accuracy_on_held_out_labels(per_document, tables):
    rows = per_document(jobs.quality_scores)
    labels = column_by_key(tables["labels"], "doc_id", "quality")
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    assert (
        np.mean(
            [
                rows[doc_id].predicted == label
                for doc_id, label in labels.items()
                if rows[doc_id].held_out
            ]
        )
        >= 0.85
    )


def test_language_accuracy_on_held_out_texts(per_document, tables, texts):
    rows = per_document(jobs.language_predictions)
    languages = column_by_key(tables["documents"], "doc_id", "lang")
    assert all(
        (rows[doc_id].lang_pred != "und") == any(map(str.isalpha, text))
        for doc_id, text in texts.items()
    )
    is_correct = [
        rows[doc_id].lang_pred == lang
        for doc_id, lang in languages.items()
        if lang and rows[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.9


def test_neighbours_have_exact_scores_and_high_recall(results, tables):
    embeddings = {
        vec_id: np.array(vec, float)
        for vec_id, vec in column_by_key(
            tables["embeddings"], "vec_id", "embedding"
        ).items()
    }
    unit_vectors = {
        vec_id: vec / np.linalg.norm(vec)
        for vec_id, vec in embeddings.items()
        if np.isfinite(vec).all() and vec.any()
    }
    expected = {
        (query_id, vec_id)
        for query_id in unit_vectors
        if query_id % 50 == 0
        for vec_id in sorted(
            unit_vectors.keys() - {query_id},
            key=lambda vec_id: (-unit_vectors[query_id] @ unit_vectors[vec_id], vec_id),
        )[:5]
    }
    actual = results[jobs.nearest_neighbours].result()
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(expected)
    assert all(
        abs(row.score - unit_vectors[row.query_id] @ unit_vectors[row.vec_id]) < 1e-12
        for row in actual
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_documents_with_license_notices_match_reference_regex(per_document, texts):
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)(licensed|released) under|rights reserved", text)
    }
    assert (
        {
            doc_id
            for doc_id, row in per_document(jobs.license_notices).items()
            if row.n_notices
        }
        == expected
        != set()
    )


def test_base_spans_match_reference_rules(per_document, texts):
    for doc_id, row in per_document(jobs.personal_data_spans).items():
        spans = [
            (kind, match.start(), match.end())
            for kind, (pattern, is_valid) in BASE_PII_RULES.items()
            for match in re.finditer(pattern, texts[doc_id])
            if is_valid(match[0])
        ]
        span_strings = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row.base_sha256 == digest(",".join(span_strings)) and set(
            span_strings
        ) <= set(row.spans.split(","))
        assert Counter({kind: row[f"n_{kind}"] for kind in BASE_PII_RULES}) == Counter(
            kind for kind, _, _ in spans
        )


def test_flags_all_documents_sharing_a_13_gram_with_benchmark(
    per_document, tables, texts
):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*[words[shift:] for shift in range(n)]))

    def find_overlapping_ids(n):
        benchmark_ngrams = set().union(
            *[
                extract_ngrams(item, n)
                for item in tables["benchmark"]["text"].to_pylist()
            ]
        )
        return {
            doc_id
            for doc_id, text in texts.items()
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flagged_ids = {
        doc_id
        for doc_id, row in per_document(jobs.benchmark_contamination).items()
        if row.contaminated
    }
    assert set() < find_overlapping_ids(13) <= flagged_ids <= find_overlapping_ids(4)


def test_repeat_removal_matches_sliding_window_reference(per_document, texts):
    rows = per_document(jobs.repeat_removal)
    seen = set()
    for doc_id, text in texts.items():
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if (window := data[start : start + 100]) in seen:
                removed_mask[start : start + 100] = True
            seen.add(window)
        deduplicated = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        n_runs = sum(is_removed for is_removed, _ in groupby(removed_mask))
        assert tuple(rows[doc_id]) == (
            doc_id,
            len(data),
            removed_mask.sum(),
            n_runs,
            digest(deduplicated),
        )


def test_token_round_trips_match_sentencepiece(per_document, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    for doc_id, row in per_document(jobs.token_round_trips).items():
        ids = tokenizer.encode(texts[doc_id])
        assert tuple(row) == (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
