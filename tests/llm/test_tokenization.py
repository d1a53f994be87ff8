"""Test that encoding and decoding match the SentencePiece library."""

import os
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import SYLLABLES, collect_by_id, documents, generate_prose
from tests.support import collect_sorted_rows
from tidemark.llm.backtracking import BacktrackingEncoder
from tidemark.llm.piece_model import read_piece_model
from tidemark.llm.tokenization import decode, encode, round_trip
from tidemark.runtime import create_local_df


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return read_piece_model(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    scores=st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=14
    ),
    text=st.text("ab", max_size=30),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary(scores, text):
    piece_scores = {"a": 0, "b": 0} | scores
    piece_to_id = {piece: token_id for token_id, piece in enumerate(piece_scores)}
    encoder = BacktrackingEncoder(piece_to_id, list(piece_scores.values()), [])
    assert encoder.encode(text) == [piece_to_id[piece] for piece in encoder.merge(text)]


def test_round_trip_matches_sentencepiece(spark, model, library):
    fragments = [
        *" \n\t\r\0▁�é株😀\U0010ffff=",
        "  ",
        " " * 19,
        "<s>",
        "<0x41>",
        "1234",
        "the",
        "ing",
        "a" * 9,
    ]
    texts = [
        "",
        " ",
        "▁",
        "a" * 50_001,
        " " * 1_001,
        generate_prose(1, 400_000),
        *[generate_prose(2, 300, language) for language in SYLLABLES],
    ]
    texts += ["".join(Random(seed).choices(fragments, k=12)) for seed in range(400)]
    texts += ["".join(Random(seed).choices(model.pieces, k=12)) for seed in range(400)]
    actual = collect_by_id(
        round_trip(documents(spark, enumerate(texts)), model), "(token_ids, decoded)"
    )
    expected = [
        (token_ids, library.decode(token_ids)) for token_ids in library.encode(texts)
    ]
    assert [
        text
        for doc_id, text in enumerate(texts)
        if tuple(actual[doc_id]) != expected[doc_id]
    ] == []


def test_decoding_arbitrary_token_ids_matches_sentencepiece(spark, model, library):
    candidate_ids = [
        *range(259),
        *[0, 1, 2, 259, 272, 28_705] * 30,
        *[3 + byte for byte in "é株".encode()] * 20,
    ]
    sequences = [
        Random(seed).choices(candidate_ids, k=seed % 7) for seed in range(2_000)
    ]
    tokens_df = create_local_df(
        spark, enumerate(sequences), "doc_id INT, token_ids ARRAY<INT>"
    )
    assert collect_by_id(decode(tokens_df, model), "decoded") == dict(
        enumerate(map(library.decode, sequences))
    )


def test_handles_nulls_invalid_token_ids_and_empty_input(spark, model):
    docs = documents(spark, [(1, None), (None, "the"), (None, "the")])
    assert collect_sorted_rows(
        decode(encode(docs, model), model), "token_ids", "decoded"
    ) == [([], ""), *[([272], "the")] * 2]
    invalid_df = create_local_df(
        spark, [(1, None), (2, [None, -1, 10**6])], "doc_id INT, token_ids ARRAY<INT>"
    )
    assert collect_by_id(decode(invalid_df, model), "decoded") == {
        1: "",
        2: model.unknown_surface * 3,
    }
    assert round_trip(documents(spark, []), model).collect() == []


def test_rejects_model_with_unsupported_normalizer(path, tmp_path):
    # Deliberately make the model incompatible by appending a second normalizer entry with default settings.
    (modified_path := tmp_path / "altered.model").write_bytes(
        path.read_bytes() + b"\x1a\x00"
    )
    with pytest.raises(ValueError, match="removes extra spaces"):
        read_piece_model(modified_path)
