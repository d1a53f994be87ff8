"""Test that the masked language model is normalized and learns from both left and right context."""

from math import exp
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, documents
from tidemark.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tidemark.llm.window_network import NetworkConfig, Examples, WindowNetwork

# Synthetic language of fixed phrases. A masked "red" or "old" can only be disambiguated by its right context.
PHRASES = ["the red fox runs", "the old owl sleeps", "some tall tree grows"]
VOCABULARY = sorted({word for phrase in PHRASES for word in phrase.split()})


def text(seed, num_phrases=20):
    return " ".join(Random(seed).choices(PHRASES, k=num_phrases))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(None, None), *[(seed, text(seed, 2_000)) for seed in range(60)]]
    )
    return train_masked_model(
        docs,
        NetworkConfig(embedded_tokens=9, token_classes=4),
        rounds=2,
        frequent_tokens=9,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    config = NetworkConfig(
        embedded_tokens=3, token_classes=2, class_members=3, embedding=3, hidden=5
    )
    network = WindowNetwork(config, groups=2)
    network.flat[:] = rng.normal(0, 0.5, len(network.flat))
    examples = Examples(
        rng.integers(6, size=(9, 4)), rng.integers(4, size=9), rng.integers(3, size=9)
    )

    def compute_loss(delta):
        return (
            -WindowNetwork(config, 2, network.flat + delta)
            .log_probabilities(examples)
            .mean()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-3
        for step in 1e-3 * np.eye(len(network.flat))
    ]
    assert network.gradient(examples) == pytest.approx(numerical_gradient, abs=2e-3)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    shuffled_words = text(999).split()
    Random(0).shuffle(shuffled_words)
    scores_df = score_pseudo_likelihood(
        documents(spark, [(1, text(999)), (2, " ".join(shuffled_words))]), model
    )
    perplexity = collect_by_id(scores_df, "pseudo_perplexity")
    # With three four-word phrases, a left-context-only model cannot get below a perplexity of 3 ** (1 / 4), about 1.32.
    assert perplexity[1] < 1.3 and perplexity[2] > 10


def test_token_probabilities_sum_to_one(spark, model):
    scores = collect_by_id(
        score_pseudo_likelihood(documents(spark, enumerate(VOCABULARY)), model),
        "log_likelihood",
    )
    assert sum(map(exp, scores.values())) == pytest.approx(1, abs=1e-3)
    assert model.counts.groupBy().sum("count").first()[0] == 60 * 2_000 * 4


def test_scores_edge_case_documents(spark, model):
    texts = [None, " ", "Unheard, of!", text(4, 50_000), text(5), text(5)]
    docs = documents(spark, [*enumerate(texts, start=1), (5, text(5)), (None, "the")])
    scores = collect_by_id(
        score_pseudo_likelihood(docs, model),
        "(n_tokens, log_likelihood, pseudo_perplexity)",
    )
    assert {doc_id: score.n_tokens for doc_id, score in scores.items()} == {
        1: 0,
        2: 0,
        3: 4,
        4: 200_000,
        5: 80,
        6: 80,
    }
    assert (
        scores[1] == scores[2] == (0, 0, None) and scores[3].pseudo_perplexity > 1_000
    )
    assert scores[5].log_likelihood == pytest.approx(scores[6].log_likelihood, abs=1e-3)


def test_empty_corpus_returns_no_scores(spark):
    empty_df = documents(spark, [])
    assert score_pseudo_likelihood(
        empty_df, train_masked_model(empty_df, rounds=1)
    ).isEmpty()
