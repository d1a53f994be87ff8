"""Tests that weighted MinHash finds the same near-duplicate groups as a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, documents, generate_prose, words
from tests.support import collect_sorted_rows
from tidemark.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tidemark.llm.weighted_minhash import (
    WeightedSet,
    consistent_samples,
    weighted_jaccard,
)


def family(seed, size):
    """Generate transitively linked near-duplicates, each a copy of an earlier text with up to three words replaced."""
    rng, texts = Random(seed), [words(seed, 160)]
    while len(texts) < size:
        texts.append(variant := list(rng.choice(texts)))
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(len(variant))] = f"new{rng.randrange(999)}"
    return texts


def brute_force_groups(texts):
    counts = [Counter(zip(*[text[shift:] for shift in range(5)])) for text in texts]
    doc_freqs = Counter(shingle for shingles in counts for shingle in shingles)
    idf = {
        shingle: 1 + log((1 + len(texts)) / (1 + doc_freq))
        for shingle, doc_freq in doc_freqs.items()
    }
    weights = [
        Counter({shingle: count * idf[shingle] for shingle, count in shingles.items()})
        for shingles in counts
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if any(
            (vectors[a] & vectors[b]).total() >= 0.8 * (vectors[a] | vectors[b]).total()
            for vectors in (weights, counts)
        ):
            target_group, source_group = sorted([groups[a], groups[b]])
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return dict(enumerate(groups))


@pytest.mark.parametrize("spread", [0.2, 1.0, 3.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    elements = np.sort(rng.integers(2**64, size=700, dtype=np.uint64))
    left, right = (
        WeightedSet(subset, rng.lognormal(0, spread, 650))
        for subset in (elements[:650], elements[50:])
    )
    collision_rate = np.mean(
        consistent_samples(left, 1_500) == consistent_samples(right, 1_500)
    )
    assert collision_rate == pytest.approx(weighted_jaccard(left, right), abs=0.04)


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark):
    texts = [
        *family(1, 60),
        *family(2, 15),
        *family(3, 2),
        *[words(9, 60) + words(seed, 60) for seed in range(10, 25)],
    ]
    Random(0).shuffle(texts)
    expected = brute_force_groups(texts)
    groups_df = group_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), tile_side=8
    )
    assert collect_by_id(groups_df, "group_id") == expected
    assert 18 == len(set(expected.values())) < len(set(map(tuple, texts))) - 20


@pytest.mark.parametrize("copies", [1, 150])
def test_edit_tolerance_is_independent_of_group_size(spark, copies):
    def make_variant(variant_id, n_edits):
        tokens = words(1, 204)
        for position in range(5 + variant_id % 30, 35 * n_edits, 35):
            tokens[position] = f"new{variant_id}"
        return " ".join(tokens)

    # With 200 shingles, Jaccard similarity is 180 / 220 after four edits and 175 / 225 after five.
    texts = [
        make_variant(0, 0),
        *[make_variant(variant_id, 4) for variant_id in range(copies)],
        make_variant(copies, 5),
    ]
    actual = collect_by_id(
        group_near_duplicates(documents(spark, enumerate(texts))), "group_id"
    )
    assert actual == {**dict.fromkeys(range(copies + 1), 0), copies + 1: copies + 1}


def test_groups_duplicates_that_differ_by_common_footer(spark):
    footer = generate_prose(0, 30)
    texts = [
        generate_prose(1, 90),
        *[f"{generate_prose(seed, 90)} {footer}" for seed in range(1, 60)],
    ]
    actual = collect_by_id(
        group_near_duplicates(documents(spark, enumerate(texts))), "group_id"
    )
    assert actual == {doc_id: doc_id for doc_id in range(60)} | {1: 0}


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = generate_prose(1, 120_000)
    rows = [
        *enumerate(
            [None, "", "!!", "??", "Two words", "two, WORDS", "words two"], start=1
        ),
        (None, "no id"),
    ]
    rows += [
        (-8, long_text),
        (9, f"Prefix. {long_text}"),
        (10, generate_prose(1, 60_000)),
        *[(11, generate_prose(2))] * 2,
        (12, "a"),
        (12, "b"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, dict(rows)[doc_id]) for doc_id in (-8, 1, 3, 4, 5, 7, 10, 11, 12)
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
