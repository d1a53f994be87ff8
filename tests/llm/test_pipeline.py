"""End-to-end tests of the pipeline and jobs on a corpus directory. All personal data here is synthetic."""

from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm import jobs
from tidemark.runtime import create_local_df

BENCHMARK_ITEM = generate_prose(900, 30)
CLEAN_TEXTS = {doc_id: generate_prose(doc_id, 5 + 4 * doc_id) for doc_id in range(60)}
JUNK_TEXTS = {doc_id: generate_junk_text(doc_id) for doc_id in range(100, 130)}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[50],
    201: f"{CLEAN_TEXTS[51]} Amen.",
    202: f"{generate_prose(202)} {BENCHMARK_ITEM} {generate_prose(203)}",
    203: f"{generate_prose(204)} Write to someone@example.org today.",
}


def write_corpus(spark, corpus_dir, rows):
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in [*CLEAN_TEXTS, *JUNK_TEXTS]
        if rows
    ]
    docs = create_local_df(spark, rows, "doc_id BIGINT, text STRING").selectExpr(
        "*", "'en' AS lang", "0L AS n_chars"
    )
    with_conflicting_columns(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    edge_case_rows = [
        (300, None),
        (301, ""),
        (None, generate_prose(302)),
        (1, CLEAN_TEXTS[1]),
        (303, generate_prose(303, 40_000)),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*(CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS).items(), *edge_case_rows],
    )


def test_applies_all_stages_and_keeps_clean_documents(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    redacted_text = INJECTED_TEXTS[203].replace("someone@example.org", "[EMAIL]")
    non_empty_df = result_df.where("text != ''")
    assert collect_sorted_rows(non_empty_df, "doc_id", "text") == [
        *CLEAN_TEXTS.items(),
        (203, redacted_text),
        (303, generate_prose(303, 40_000)),
    ]
    assert non_empty_df.where(
        "NOT lossless OR n_tokens = 0 OR n_chars != length(text) OR score != 'own'"
    ).isEmpty()


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


def test_redact_and_tokenize_keep_null_and_empty_texts(spark, folder):
    docs = jobs.read_table(spark, folder, "documents").where("doc_id IN (300, 301)")
    encoded_df = corpus_pipeline.tokenize(
        spark, corpus_pipeline.redact(spark, docs, folder), folder
    )
    assert collect_sorted_rows(
        encoded_df, "text", "n_chars", "token_ids", "lossless"
    ) == [(None, None, [], True), ("", 0, [], True)]


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(jobs.quality_scores, 2, 4), (jobs.language_predictions, 1, 3)],
)
def test_assigns_held_out_fold_by_crc32_of_doc_id(spark, folder, job, fold, folds):
    held_out = collect_by_id(job(spark, folder).where("doc_id < 60"), "held_out")
    assert held_out == {
        doc_id: crc32(str(doc_id).encode()) % folds == fold for doc_id in CLEAN_TEXTS
    }


def test_sha256_digests_match_spans_and_decoded_text(spark, folder):
    start = INJECTED_TEXTS[203].index("someone")
    expected_spans = f"email:{start}:{start + 19}"
    spans_df = jobs.personal_data_spans(spark, folder).where("doc_id = 203")
    assert collect_sorted_rows(spans_df) == [
        (203, 1, 0, 0, 0, sha256(expected_spans.encode()).hexdigest(), expected_spans)
    ]
    digests = collect_by_id(jobs.token_round_trips(spark, folder), "decoded_sha256")
    assert (digests[7], digests[300]) == (
        sha256(CLEAN_TEXTS[7].encode()).hexdigest(),
        sha256().hexdigest(),
    )
