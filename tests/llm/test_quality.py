"""Test that the rule ensemble detects low-quality text with a sparse set of rules evaluated in Spark."""

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_junk_text,
    generate_prose,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tidemark.llm.learning import sigmoid
from tidemark.llm.quality import filter_by_quality, score_quality, train_quality_model
from tidemark.llm.rules import fit_rules, fit_lasso_logistic
from tidemark.llm.text_statistics import compute_text_statistics
from tidemark.runtime import create_local_df

TEXTS = {
    doc_id: (
        generate_junk_text(doc_id)
        if doc_id % 4 == 0
        else generate_prose(doc_id, 20 + doc_id)
    )
    for doc_id in range(240)
}
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 0), (1, None), (2, 7), (3, 0), (9_999, 0)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(160)]
    return train_quality_model(
        documents(spark, TEXTS.items()),
        create_local_df(spark, labels * 2 + invalid_labels, LABELS_SCHEMA),
        120,
    )


def test_text_statistics_match_expected_values(spark):
    stats_df = documents(spark, [(1, "Aa bb.\nAa bb.\n7 #"), (2, "")]).withColumn(
        "s", compute_text_statistics(col("text"))
    )
    stats, empty_stats = (
        row.asDict() for _, row in collect_sorted_rows(stats_df, "doc_id", "s")
    )
    expected = {
        "words": 5,
        "capital_share": 2 / 8,
        "symbol_share": 1 / 17,
        "top_word_share": 2 / 5,
        "word_length": 1.8,
    }
    expected |= {
        "repeated_line_share": 1 / 3,
        "closed_line_share": 2 / 3,
        "repeated_trigram_share": 0,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)
    assert set(empty_stats.values()) == {0}


def test_repeated_word_share_is_independent_of_text_length(spark):
    docs = documents(
        spark, [(1, generate_prose(1, 1_000)), (2, generate_prose(2, 50_000))]
    )
    shares = collect_by_id(
        docs.withColumn("s", compute_text_statistics(col("text"))),
        "s.repeated_word_share",
    )
    assert shares[2] == pytest.approx(shares[1], abs=0.05)


def test_lasso_converges_and_drops_irrelevant_features():
    rng, penalty = np.random.default_rng(1), 0.02
    features = (rng.random((2_000, 12)) < 0.5).astype(np.float32)
    labels = (
        rng.random(2_000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, penalty)
    gradient = (
        (labels - sigmoid(intercept + features @ weights)) @ features / len(labels)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([penalty, -penalty], abs=1e-3)
        and np.abs(gradient[2:]).max() < penalty
    )


def test_learns_conjunction_and_spark_probabilities_match_numpy(spark):
    features = dict(zip("ab", np.random.default_rng(2).random((2, 400))))
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.4)).astype(float)
    model = fit_rules(features, labels)
    rule_masks = [
        np.all(
            [condition.holds(features[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule in model.weights
    ]
    expected = sigmoid(
        model.intercept + np.array(list(model.weights.values())) @ rule_masks
    )
    features_df = create_local_df(spark, zip(*features.values()), "a DOUBLE, b DOUBLE")
    scores_df = features_df.select(model.probability(struct("a", "b")))
    assert [score for (score,) in scores_df.collect()] == pytest.approx(expected)
    assert np.mean((expected > 0.5) == labels) > 0.98


def test_sparse_model_classifies_held_out_texts_without_shuffle(spark, model):
    scores_df = score_quality(documents(spark, TEXTS.items()), model)
    assert {
        doc_id
        for doc_id, score in collect_by_id(scores_df, "score").items()
        if score < 0.7
    } == set(range(0, 240, 4))
    assert (
        0 < len(model.weights) < 20
        and " if " in str(model)
        and "Exchange" not in get_physical_plan(scores_df)
    )


def test_edge_case_documents_are_scored_independently(spark, model):
    long_docs = [
        (4, generate_prose(4, 150_000)),
        (5, generate_prose(5) + " | #" * 100_000),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, TEXTS[1]),
        *long_docs,
        (6, generate_junk_text(0)),
        (6, generate_junk_text(0)),
    ]
    docs = documents(spark, rows)
    scores = collect_by_id(score_quality(docs, model), "score")
    assert 0 <= scores[1] == scores[2] <= 1 and scores[5] < 0.7 < scores[4]
    filtered_df = filter_by_quality(
        docs.where("doc_id IS NULL OR doc_id > 2"), model, 0.7
    )
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id", "score"
    ) == [(None, "own"), (4, "own")]


def test_model_trained_without_labels_keeps_all_documents(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, generate_junk_text(1))])
    model = train_quality_model(empty_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert (
        collect_by_id(score_quality(docs, model), "score") == {1: 0.5}
        and filter_by_quality(docs, model, 0.7).count() == 1
    )
    assert score_quality(empty_df, model).collect() == []
