"""Test that shingle document frequencies are exact for any number of shuffle levels and reducer fan-in is bounded."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.llm.corpus import documents, generate_prose
from tidemark.llm.shingles import (
    MAX_FAN_OUT,
    BlockFrequencies,
    ShuffleLevel,
    find_repeated_shingles,
    count_shingles,
    build_word_table,
)
from tidemark.llm.staging import deduplicate_by_doc_id, materialize


def stage_words_in_small_blocks(spark, texts):
    words_df = build_word_table(
        deduplicate_by_doc_id(documents(spark, enumerate(texts))), 5
    )
    return materialize(
        words_df.selectExpr("doc_id", "doc_id div 7 - 3 AS block", "words")
    )


@pytest.mark.parametrize("max_fan_out", [MAX_FAN_OUT, 4, 3])
def test_every_block_receives_exact_document_frequencies(spark, max_fan_out):
    texts = [
        f"{generate_prose(0, 12)} {generate_prose(seed % 9, 12)} {generate_prose(seed, 20)}"
        for seed in range(300)
    ]
    words_df = stage_words_in_small_blocks(
        spark, [*texts, None, "", "two words", generate_prose(1_000)]
    )
    doc_shingles = [
        (row.block, count_shingles(row.words, 5)[0]) for row in words_df.collect()
    ]
    expected = Counter(
        shingle for _, shingles in doc_shingles for shingle in shingles.tolist()
    )
    assert {1, 300} < set(expected.values())

    repeated_shingles = find_repeated_shingles(words_df, 5, max_fan_out).toArrow()
    for block, shingles in doc_shingles:
        frequencies = BlockFrequencies(
            repeated_shingles.filter(pc.field("block") == block)
        ).of(shingles)
        assert frequencies.tolist() == [
            expected[shingle] for shingle in shingles.tolist()
        ]


@pytest.mark.parametrize("texts", [[], [generate_prose(1)]])
def test_returns_empty_result_when_no_shingles_repeat(spark, texts):
    assert find_repeated_shingles(
        stage_words_in_small_blocks(spark, texts), 5, max_fan_out=4
    ).isEmpty()


def test_hot_shingle_is_tree_aggregated_with_bounded_fan_in():
    num_blocks = 27_000
    hot_shingle = np.array([0x9E3779B97F4A7C15], np.uint64)
    level, senders = ShuffleLevel.first(num_blocks, max_fan_out=30), range(num_blocks)
    for _ in range(3):
        senders = Counter(
            int(level.stations(sender, hot_shingle)[0]) for sender in senders
        )
        assert max(senders.values()) <= 60
        level = level.narrower()
    assert len(senders) == 1


@pytest.mark.parametrize(
    ("stations", "ranges", "lanes"),
    [(1, 1, 1), (16_384, 16_384, 1), (49_000_000, 7_000, 7_000)],
)
def test_adds_shuffle_level_only_when_max_fan_out_is_exceeded(stations, ranges, lanes):
    level = ShuffleLevel.first(stations, MAX_FAN_OUT)
    assert (level.ranges, level.lanes) == (ranges, lanes)
