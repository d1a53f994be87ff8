"""SentencePiece encoding and decoding, with results identical to the SentencePiece library."""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.llm.backtracking import BacktrackingEncoder
from tidemark.llm.batches import (
    apply_to_slices,
    to_list_array,
    offsets,
    to_binary_array,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from tidemark.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel

# Use larger slices than the default, since each distinct word is looked up once per slice.
_SLICE_BYTES = 2 * 1024 * 1024
_WORD_CACHE_GENERATION_SIZE = 300_000
# Sentinel bytes that never occur in UTF-8. When decoding, the first marks a control token, which ends a byte sequence.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_UNDECODABLE = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {
    0xDC00 + _CONTROL[0]: None
}


class _Codec:
    """Batch encoder and decoder with a model's lookup tables and a per-worker cache of recently encoded words."""

    def __init__(self, model: PieceModel) -> None:
        self._prefix = b" " * model.adds_space
        vocab, byte_ids, surfaces = {}, [0] * 256, []
        for token_id, (piece, piece_type) in enumerate(zip(model.pieces, model.types)):
            if piece_type == NORMAL:
                vocab[piece.replace(SPACE_MARK, " ")] = token_id
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
            elif piece_type == BYTE:
                byte_ids[byte := int(piece.strip("<>"), 16)] = token_id
                surfaces.append(bytes([byte]).replace(_CONTROL, _INVALID))
            else:
                surfaces.append(
                    _CONTROL
                    if piece_type == CONTROL
                    else model.unknown_surface.encode()
                )
        self._encoder = BacktrackingEncoder(vocab, model.scores, byte_ids)
        self._surfaces = pa.array([*surfaces, model.unknown_surface.encode()])
        self._types = np.array([*model.types, 0])
        self._separable = np.tile((np.arange(256) & 0xC0) != 0x80, 256)
        self._separable[
            [
                first << 8 | second
                for piece in vocab
                for first, second in pairwise(piece.encode())
            ]
        ] = False
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _word_ids(self, words: list[bytes]) -> pa.ListArray:
        if len(self._recent) > _WORD_CACHE_GENERATION_SIZE:
            self._older, self._recent = self._recent, {}
        encoded = list(map(self._recent.get, words))
        for index, word in enumerate(words):
            if encoded[index] is None:
                encoded[index] = (
                    self._older.get(word)
                    or array("i", self._encoder.encode(word.decode())).tobytes()
                )
                if len(word) <= 64:
                    self._recent[word] = encoded[index]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return to_list_array(
            offsets(sizes) // 4, np.frombuffer(b"".join(encoded), np.int32)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, pre-tokenizing between characters that are never adjacent in any piece."""
        normalized = (
            pc.replace_substring(texts, SPACE_MARK, " ").cast(pa.binary()).to_pylist()
        )
        prefixed = [text and self._prefix + text for text in normalized]
        bounds = offsets(np.fromiter(map(len, prefixed), np.int64, len(prefixed)))
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(word_bounds, data).dictionary_encode()
        ids = self._word_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(words.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)], ids.values
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence of token ids to text."""
        unknown_id = len(self._surfaces) - 1
        raw_ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((raw_ids < 0) | (raw_ids > unknown_id), unknown_id, raw_ids)
        bounds = offsets(pc.list_value_length(sequences).fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(bounds, self._surfaces.take(ids)), b""
        ).to_pylist()
        texts = []
        for data, (start, end) in zip(joined, pairwise(bounds.tolist())):
            try:
                text = data.decode()
            except UnicodeDecodeError:
                text = data.decode(errors="surrogateescape").translate(_UNDECODABLE)
            while start < end and self._types[ids[start]] == CONTROL:
                start += 1
            has_prefix = (
                self._prefix and start < end and self._types[ids[start]] == NORMAL
            )
            texts.append(text.removeprefix(" ") if has_prefix else text)
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _codec(model: PieceModel) -> _Codec:
    return _Codec(model)


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, without BOS or EOS tokens. Requires no shuffle.

    Each row is encoded independently. Null or empty text produces an empty array.
    Duplicate rows and null ids are preserved, existing ``token_ids`` are overwritten, and empty input gives empty output.
    """
    ids = apply_to_slices(
        lambda texts: _codec(model).encode(texts),
        "ARRAY<INT>",
        sanitize_text(),
        limit=_SLICE_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``token_ids``.

    A null array decodes to an empty string. Control tokens produce no output, each invalid UTF-8 byte becomes U+FFFD,
    and null or out-of-vocabulary ids are treated as the unknown token.
    """
    ids = col("token_ids").cast("ARRAY<BIGINT>")
    return df.withColumn(
        "decoded",
        apply_to_slices(lambda batch: _codec(model).decode(batch), "STRING", ids),
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one pass, avoiding a second transfer to the Python worker."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        codec = _codec(model)
        return to_struct_array(
            token_ids=(ids := codec.encode(texts)), decoded=codec.decode(ids)
        )

    schema = "token_ids ARRAY<INT>, decoded STRING"
    return with_struct_fields(
        docs,
        apply_to_slices(encode_and_decode, schema, sanitize_text(), limit=_SLICE_BYTES),
    )
