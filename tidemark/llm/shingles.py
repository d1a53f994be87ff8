"""Word shingling and corpus-wide document frequencies.

A corpus has about as many shingles as words, so shingles are never exploded into Spark rows. Documents read together
form a block. Each block pre-aggregates its shingle counts and sends one packet per hash range. The reducer for each
range (the ``station`` column) sums its packets and responds only for shingles that occur more than once. Nothing is
broadcast.

With millions of blocks and ranges, each packet would hold a single shingle, and a common shingle would be a hot key
whose reducer receives a packet from every block. To avoid this, each sender targets a bounded number of wider ranges,
each with several reducers. These partially aggregate a subset of the senders, then query the next level with the
partial sums just as a block would.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tidemark.llm.batches import (
    repartition_by_keys,
    map_batches,
    offsets,
    to_binary_array,
    split_into_slices,
    find_run_starts,
)
from tidemark.llm.characters import CharacterBatch, compute_rolling_hashes
from tidemark.llm.staging import materialize
from tidemark.runtime import estimate_input_bytes

_BLOCK_BYTES = 4 * 1024 * 1024
# Stored input bytes per hash range, equivalent to about a million shingles.
_BYTES_PER_RANGE = 2 * 1024 * 1024
# Maximum packets per sender, which gives about 40 shingles per packet. Two levels scale to 500 TB.
MAX_FAN_OUT = 16_384
_PACKET_SCHEMA = "block BIGINT, shingles BINARY, counts BINARY"
_ROUTED_PACKET_SCHEMA = f"station BIGINT, {_PACKET_SCHEMA}"


@dataclass(frozen=True)
class ShuffleLevel:
    """One level of the shuffle: ``ranges`` hash ranges, each salted by sender across ``lanes`` reducers."""

    ranges: int
    lanes: int
    fan_out: int

    @classmethod
    def first(cls, min_ranges: int, max_fan_out: int) -> ShuffleLevel:
        """Return the first level of the shallowest hierarchy that reaches at least ``min_ranges`` hash ranges."""
        levels = next(
            depth for depth in count(1) if max(max_fan_out, 2) ** depth >= min_ranges
        )
        fan_out = next(
            width
            for width in count(math.floor(min_ranges ** (1 / levels)))
            if width**levels >= min_ranges
        )
        return cls(fan_out, fan_out ** (levels - 1), fan_out)

    def narrower(self) -> ShuffleLevel:
        """Return the next level. The last level has one reducer per range, so it computes the global totals."""
        return ShuffleLevel(
            self.ranges * self.fan_out, self.lanes // self.fan_out, self.fan_out
        )

    def stations(self, sender: int, shingles: np.ndarray) -> np.ndarray:
        """Return the reducer id for each of the sender's shingles."""
        range_ids = ((shingles >> 32) * np.uint64(self.ranges) >> 32).view(np.int64)
        return (
            range_ids * self.lanes
            + xxhash.xxh3_64_intdigest(b"%d" % sender) % self.lanes
        )


def _hash_words(texts: pa.Array, size: int) -> list[bytes]:
    """Encode each text as packed 32-bit word hashes.

    A text with fewer than ``size`` words produces exactly one shingle, derived from all its words. If it has no words,
    the shingle is derived from its characters.
    """
    words = CharacterBatch(texts).words()
    hashes32 = words.hashes.astype(np.uint32)
    hashed_texts = []
    for text, (start, end) in zip(texts, pairwise(words.bounds.tolist())):
        if end - start >= size:
            hashed_texts.append(hashes32[start:end].tobytes())
        else:
            digest = xxhash.xxh3_128_digest(
                words.hashes[start:end].tobytes() or text.as_py().encode()
            )
            hashed_texts.append((digest * size)[: 4 * size])
    return hashed_texts


def build_word_table(texts: DataFrame, size: int) -> DataFrame:
    """Return ``doc_id``, ``block`` and hashed ``words`` per text. Materialize the result to keep the blocks stable."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in split_into_slices(batch["text"], _BLOCK_BYTES):
                ids, block = batch["doc_id"][rows], batch["text"][rows]
                words = [
                    hashed
                    for part in split_into_slices(block)
                    for hashed in _hash_words(block[part], size)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": ids,
                        "block": pa.repeat(ids[0], len(ids)),
                        "words": words,
                    }
                )

    return map_batches(texts, hash_batches, "doc_id BIGINT, block BIGINT, words BINARY")


def _count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values.sort()
    run_starts = find_run_starts(values)
    return values[run_starts], np.diff(run_starts, append=len(values))


def count_shingles(word_hashes: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one document's distinct shingles in ascending order, along with their counts."""
    return _count_unique(
        compute_rolling_hashes(np.frombuffer(word_hashes, np.uint32), size)
    )


def _decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packets into concatenated shingles, their counts, and the packet offsets."""
    shingles = packets["shingles"].to_pylist()
    counts = packets["counts"].to_pylist()
    bounds = offsets(np.array([len(buf) // 8 for buf in shingles], np.int64))
    int64_counts = [
        np.frombuffer(buf, f"u{len(buf) // length}").astype(np.int64)
        for buf, length in zip(counts, np.diff(bounds))
    ]
    return (
        np.frombuffer(b"".join(shingles), np.uint64),
        np.concatenate([bounds[:0], *int64_counts]),
        bounds,
    )


def _encode_packets(
    blocks: np.ndarray, starts: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> dict[str, pa.Array]:
    """Encode packet columns, split at ``starts``. Counts are downcast to the smallest dtype that fits."""
    bounds = np.append(starts, len(shingles))
    downcast = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return {
        "block": blocks,
        "shingles": to_binary_array(bounds, shingles),
        "counts": to_binary_array(bounds, downcast),
    }


def _build_requests(
    sender: int, shingles: np.ndarray, counts: np.ndarray, level: ShuffleLevel
) -> dict[str, pa.Array]:
    """Build one request packet per reducer. The sender's shingles must be distinct and in ascending order."""
    reducers = level.stations(sender, shingles)
    starts = find_run_starts(reducers)
    return {
        "station": reducers[starts],
        **_encode_packets(np.full(len(starts), sender), starts, shingles, counts),
    }


def _build_responses(
    packets: pa.Table, shingles: np.ndarray, totals: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    """Build responses to the decoded packets, with the totals of each sender's shingles that occur more than once."""
    repeated = np.flatnonzero(totals > 1)
    packet_indices = np.searchsorted(bounds, repeated, side="right") - 1
    starts = find_run_starts(packet_indices)
    blocks = packets["block"].to_numpy()[packet_indices[starts]]
    return pa.table(
        _encode_packets(blocks, starts, shingles[repeated], totals[repeated])
    )


def _send_counts(
    batches: Iterator[pa.RecordBatch], size: int, level: ShuffleLevel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for start, end in pairwise([*find_run_starts(blocks), len(blocks)]):
            doc_shingles = [
                count_shingles(words, size)[0]
                for words in batch["words"][start:end].to_pylist()
            ]
            yield pa.record_batch(
                _build_requests(
                    int(blocks[start]),
                    *_count_unique(np.concatenate(doc_shingles)),
                    level,
                )
            )


def _respond_with_counts(packets: pa.Table) -> pa.Table:
    shingles, counts, bounds = _decode_packets(packets)
    order = np.argsort(shingles)
    run_starts = find_run_starts(shingles[order])
    counts[order] = np.repeat(
        np.add.reduceat(counts[order], run_starts),
        np.diff(run_starts, append=len(order)),
    )
    return _build_responses(packets, shingles, counts, bounds)


def _propagate_responses(packets: pa.Table, answers: pa.Table) -> pa.Table:
    shingles, _, bounds = _decode_packets(packets)
    return _build_responses(
        packets, shingles, BlockFrequencies(answers).of(shingles), bounds
    )


def _resolve_requests(requests: DataFrame, level: ShuffleLevel) -> DataFrame:
    """Return the responses to the request packets sent to ``level``."""
    by_reducer = repartition_by_keys(requests, "station").groupBy("station")
    if level.lanes == 1:
        return by_reducer.applyInArrow(_respond_with_counts, _PACKET_SCHEMA)

    def forward_requests(packets: pa.Table) -> pa.Table:
        shingles, counts, _ = _decode_packets(packets)
        distinct, inverse = np.unique(shingles, return_inverse=True)
        partial_sums = np.bincount(inverse, counts).astype(np.int64)
        return pa.table(
            _build_requests(
                packets["station"][0].as_py(), distinct, partial_sums, level.narrower()
            )
        )

    responses = materialize(
        _resolve_requests(
            by_reducer.applyInArrow(forward_requests, _ROUTED_PACKET_SCHEMA),
            level.narrower(),
        )
    )
    return by_reducer.cogroup(
        repartition_by_keys(responses, "block").groupBy("block")
    ).applyInArrow(_propagate_responses, _PACKET_SCHEMA)


def find_repeated_shingles(
    words: DataFrame, size: int, max_fan_out: int = MAX_FAN_OUT
) -> DataFrame:
    """Return packets with the document frequencies of repeated shingles, per ``block`` of a materialized word table.

    ``max_fan_out`` only affects the number of shuffle levels. The counts are always exact.
    """
    num_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    level = ShuffleLevel.first(
        max(4 * num_partitions, estimate_input_bytes(words) // _BYTES_PER_RANGE),
        max_fan_out,
    )
    return _resolve_requests(
        map_batches(
            words, partial(_send_counts, size=size, level=level), _ROUTED_PACKET_SCHEMA
        ),
        level,
    )


class BlockFrequencies:
    """Document frequency lookup for one block's shingles, built from its response packets."""

    def __init__(self, packets: pa.Table) -> None:
        shingles, counts, _ = _decode_packets(packets)
        order = np.argsort(shingles)
        self._shingles = np.append(shingles[order], ~np.uint64(0))
        self._counts = np.append(counts[order], 1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the document frequency of each shingle, defaulting to 1."""
        indices = self._shingles.searchsorted(shingles)
        return np.where(self._shingles[indices] == shingles, self._counts[indices], 1)
