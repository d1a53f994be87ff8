"""Test Burrows-Wheeler transform (BWT) merging and substring deduplication against brute-force references."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, documents, generate_prose
from tidemark.llm.burrows_wheeler import merge, transform
from tidemark.llm.repeats import remove_repeats


def brute_force_repeats(texts, window):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = True
            seen.add(substring)
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return results


def run_remove_repeats(docs, *args, **kwargs):
    results = collect_by_id(remove_repeats(docs, *args, **kwargs), "(spans, kept)")
    return {
        doc_id: ([*map(list, spans)], retained_bytes)
        for doc_id, (spans, retained_bytes) in results.items()
    }


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aab\0", max_size=40), min_size=1, max_size=4), st.integers(1, 23)
)
def test_bwt_merge_sorts_rotations_and_computes_lcp_array(shards, depth):
    transforms, rotations = [], []
    for shard in [*shards, shards[0]]:
        suffix_array, bwt = transform(np.frombuffer(shard.encode(), np.uint8))
        cyclic_text = bytes([*[byte + 1 for byte in shard.encode()], 0]) * (depth + 1)
        transforms.append(bwt)
        rotations += [cyclic_text[start : start + depth] for start in suffix_array]
    interleave, lcp_array = merge(transforms, depth)
    merged = [rotations[index] for index in interleave]
    assert merged == sorted(rotations) and sorted(interleave) == list(
        range(len(rotations))
    )
    assert lcp_array.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_remove_repeats_matches_brute_force_on_edge_cases(spark):
    passage = generate_prose(1, 60, "de")
    long_text = generate_prose(2, 30_000, "fr")
    texts = {
        doc_id: f"{generate_prose(doc_id, 30)} {passage[doc_id:]} {generate_prose(-doc_id, doc_id)}"
        for doc_id in range(10, 20)
    }
    texts |= {
        1: None,
        2: "",
        -3: long_text,
        4: long_text[5:] + long_text,
        5: "ab" * 400,
        6: "x" * 100,
        7: "x" * 99,
        8: "x" * 100,
    }
    texts |= {30: passage[:60], 31: passage[60:120], 32: passage[:120]}
    docs = documents(spark, [*texts.items(), (10, texts[10]), (None, passage)])
    assert run_remove_repeats(docs) == brute_force_repeats(texts, 100)


def test_reducing_oversized_groups_preserves_result(spark):
    texts = {
        seed: "".join(Random(seed % 50).choices(["a", "b", "é", "common line"], k=40))
        for seed in range(70)
    }
    texts[99] = "z" * 20_000
    assert run_remove_repeats(
        documents(spark, texts.items()), 17, merge_bytes=120
    ) == brute_force_repeats(texts, 17)


def test_handles_empty_input_and_rejects_oversized_window(spark):
    assert run_remove_repeats(documents(spark, [])) == {}
    with pytest.raises(ValueError, match="window"):
        remove_repeats(documents(spark, []), 10**6)
