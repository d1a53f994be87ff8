"""Tests that spaced-seed matching finds the same overlaps as a brute-force comparison of all alignments."""

from random import Random

import pytest

from tests.llm.corpus import documents, generate_prose, with_conflicting_columns, words
from tests.support import collect_sorted_rows, values
from tidemark.llm.decontamination import (
    SeedScheme,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tidemark.runtime import create_local_df

ITEMS = {item_id: words(500 + item_id, 14 + 3 * item_id) for item_id in range(5)}


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id BIGINT, text STRING")
    )


def make_words_with_altered_passage(seed):
    rng = Random(seed)
    passage = ITEMS[seed % 5][rng.randrange(4) :][: rng.randrange(9, 20)]
    altered = [word if rng.random() > 0.15 else "other" for word in passage]
    return [*words(seed, seed % 7), *altered, *words(-seed, seed % 3)]


def has_overlap_brute_force(doc_words, item_words):
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= 11 for start in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize("max_broadcast_seeds", [10_000, 0])
def test_overlaps_match_brute_force(spark, max_broadcast_seeds):
    texts = {seed: make_words_with_altered_passage(seed) for seed in range(150)}
    docs = documents(
        spark, [(seed, ", ".join(text).upper()) for seed, text in texts.items()]
    )
    benchmark_df = make_benchmark(
        spark, [(item_id, " ".join(item)) for item_id, item in ITEMS.items()]
    )
    expected = [
        (seed, item_id)
        for seed in texts
        for item_id in ITEMS
        if has_overlap_brute_force(texts[seed], ITEMS[item_id])
    ]
    overlaps_df = find_overlaps(
        docs, benchmark_df, max_broadcast_seeds=max_broadcast_seeds
    )
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == expected
    assert 30 < len(expected) < 120


@pytest.mark.parametrize("max_broadcast_seeds", [10_000, 0])
def test_short_items_match_in_full_at_any_position(spark, max_broadcast_seeds):
    # The items and their altered copies are synthetic; no two items share a word.
    items = {size: [f"item{size}word{i}" for i in range(size)] for size in range(1, 12)}
    rows, expected = [], []
    for size, item in items.items():
        for prefix_len, suffix_len in [(0, 0), (0, 20), (20, 20), (20, 0)]:
            expected.append((len(rows), size, prefix_len, 0, size, size, 1.0))
            rows.append(
                (
                    len(rows),
                    ", ".join(
                        [*words(1, prefix_len), *item, *words(2, suffix_len)]
                    ).upper(),
                )
            )
        rows.append((len(rows), " ".join([*item[:-1], "other"])))
    benchmark_df = make_benchmark(
        spark, [(0, "?!"), *[(size, " ".join(item)) for size, item in items.items()]]
    )
    assert (
        collect_sorted_rows(
            find_overlaps(
                documents(spark, rows),
                benchmark_df,
                max_broadcast_seeds=max_broadcast_seeds,
            )
        )
        == expected
    )


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedScheme(masks=("1111111",))


def test_handles_edge_case_rows(spark):
    item = " ".join(ITEMS[0])
    short_item = " ".join(ITEMS[1][:8])
    benchmark_df = make_benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (3, short_item),
            (4, "the"),
            (5, None),
            (None, ""),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_prose(3, 50_000)} {item}"),
        (4, short_item),
        (4, short_item),
        (5, "the"),
        (None, item),
    ]
    docs = documents(spark, rows)
    overlaps_df = find_overlaps(docs, benchmark_df)
    assert collect_sorted_rows(overlaps_df.where("doc_id = 3 AND item_id = 1")) == [
        (3, 1, 50_000, 0, 14, 14, 1.0)
    ]
    report = collect_sorted_rows(
        build_contamination_report(docs, overlaps_df), "doc_id", "n_items", "item_id"
    )
    assert report == [
        (None, 2, 1),
        (1, 0, None),
        (2, 0, None),
        (3, 2, 1),
        (4, 1, 3),
        (5, 1, 4),
    ]
    assert values(drop_contaminated(docs, benchmark_df), "doc_id") == [1, 2]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, generate_prose(1))]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_overlaps(
        documents(spark, []), make_benchmark(spark, [(1, generate_prose(1))])
    ).isEmpty()
