"""Masked pseudo-likelihood text scoring (Salazar et al., "Masked language model scoring", 2020).

A text's score is the sum of ``log P(token | left and right context)`` over its tokens. The network first predicts the
token's class and then the token within that class. The rarest tokens in a class share one output, whose probability
is split in proportion to their exact corpus counts. The vocabulary is therefore open: no token is scored as unknown.

The network is trained on the full corpus with parameter averaging. In each round, every task trains a model replica on
its partition of the texts, and Spark averages the resulting weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, floor, lit, log2, pmod, xxhash64

from tidemark.llm.batches import (
    to_list_array,
    map_batches,
    map_slices,
    split_into_slices,
    sanitize_text,
)
from tidemark.llm.characters import DIGIT, SPACE, CharacterBatch, Tokens
from tidemark.llm.learning import Adam
from tidemark.llm.staging import (
    deduplicate_by_doc_id,
    materialize_with_cleanup,
    materialize,
)
from tidemark.llm.window_network import NetworkConfig, Examples, WindowNetwork

# Number of most frequent tokens whose counts are shipped with the job. All other counts are looked up with a join.
MAX_FREQUENT_TOKENS = 1 << 18
# A token's suffix bucket is its last code point modulo this value, stored in the low bits of the token's hash.
_NUM_SUFFIX_BUCKETS = 32
# Pseudocount for tokens that do not occur in the corpus.
_UNSEEN_PSEUDOCOUNT = 0.5
_COUNT_SLICE_BYTES = 16 * 1024 * 1024
_BATCH_TOKENS = 4096
_LEARNING_RATE = 0.02
# A weight that changed by less than this was not used by the task, so its delta is not emitted.
_EPSILON = 1e-6


def _tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words and runs of other non-whitespace characters."""
    characters = CharacterBatch(texts)
    tokens = characters.runs(
        (characters.kinds != SPACE).view(np.uint8) + (characters.kinds >= DIGIT)
    )
    keys = (
        tokens.hashes & ~np.uint64(_NUM_SUFFIX_BUCKETS - 1)
        | characters.codes[tokens.ends - 1] % _NUM_SUFFIX_BUCKETS
    )
    return replace(tokens, hashes=keys.view(np.int64))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens``, sorted by descending ``counts``, and the total token count per suffix bucket."""

    architecture: NetworkConfig
    tokens: np.ndarray
    counts: np.ndarray
    ending_counts: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    @cached_property
    def _members(self) -> np.ndarray:
        """Each token's output index within its suffix class, by rank. The last entry is for unranked tokens."""
        members = np.zeros(len(self.tokens) + 1, np.int16)
        num_token_classes = self.architecture.token_classes
        for suffix in range(_NUM_SUFFIX_BUCKETS):
            ranks = num_token_classes + np.flatnonzero(
                self.tokens[num_token_classes:] % _NUM_SUFFIX_BUCKETS == suffix
            )
            top_ranks = ranks[: self.architecture.class_members - 1]
            members[top_ranks] = 1 + np.arange(len(top_ranks))
        return members

    @cached_property
    def output_counts(self) -> np.ndarray:
        """The corpus token count for each (class, member) output."""
        totals = np.zeros(
            (
                _NUM_SUFFIX_BUCKETS + self.architecture.token_classes,
                self.architecture.class_members,
            )
        )
        totals[:_NUM_SUFFIX_BUCKETS, 0] = (
            _UNSEEN_PSEUDOCOUNT
            + self.ending_counts
            - np.bincount(
                self.tokens % _NUM_SUFFIX_BUCKETS, self.counts, _NUM_SUFFIX_BUCKETS
            )
        )
        classes = _to_token_or_suffix_ids(
            np.arange(len(self.tokens)), self.tokens, self.architecture.token_classes
        )
        np.add.at(totals, (classes, self._members[:-1]), self.counts)
        return totals

    def network(self, weights: np.ndarray | None = None) -> WindowNetwork:
        """Create a network for this vocabulary."""
        return WindowNetwork(self.architecture, _NUM_SUFFIX_BUCKETS, weights)

    def examples(self, tokens: Tokens) -> tuple[Examples, np.ndarray]:
        """Return a network example and a frequency rank for each token. Rare tokens have rank -1."""
        config = self.architecture
        ranks = self._index.get_indexer(tokens.hashes)
        positions = np.arange(len(ranks)) + config.radius * (tokens.owners + 1)
        padded = np.full(
            len(ranks) + config.radius * len(tokens.bounds),
            _NUM_SUFFIX_BUCKETS + config.embedded_tokens,
        )
        padded[positions] = _to_token_or_suffix_ids(
            ranks, tokens.hashes, config.embedded_tokens
        )
        context_ids = [
            padded[positions + offset]
            for offset in range(-config.radius, config.radius + 1)
            if offset
        ]
        classes = _to_token_or_suffix_ids(
            ranks, tokens.hashes, config.token_classes
        ).astype(np.int16)
        return (
            Examples(np.column_stack(context_ids), classes, self._members[ranks]),
            ranks,
        )


def _to_token_or_suffix_ids(
    ranks: np.ndarray, tokens: np.ndarray, top_k: int
) -> np.ndarray:
    """Map the ``top_k`` most frequent tokens to dedicated ids and all other tokens to their suffix bucket id."""
    return np.where(
        (ranks >= 0) & (ranks < top_k),
        _NUM_SUFFIX_BUCKETS + ranks,
        tokens & (_NUM_SUFFIX_BUCKETS - 1),
    )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained model. ``counts`` is a materialized table of every ``token`` in the corpus with its ``count``."""

    vocabulary: Vocabulary
    weights: np.ndarray
    counts: DataFrame


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in split_into_slices(batch["text"], _COUNT_SLICE_BYTES):
            texts = batch["text"][rows]
            token_hashes = np.concatenate(
                [_tokenize(texts[chunk]).hashes for chunk in split_into_slices(texts)]
            )
            yield pa.record_batch(
                list(np.unique(token_hashes, return_counts=True)), ["token", "count"]
            )


def _build_vocabulary(
    counts: DataFrame, architecture: NetworkConfig, frequent_tokens: int
) -> Vocabulary:
    """Build the vocabulary, using a count histogram to find a cutoff so that only frequent tokens are sorted."""
    count_bin = floor(8 * log2("count"))
    suffix = pmod("token", lit(_NUM_SUFFIX_BUCKETS))
    histogram = sorted(
        counts.groupBy(count_bin, suffix).agg(count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    count_bins, suffixes, distinct_counts, totals = (
        np.array(histogram, np.int64).reshape(-1, 4).T
    )
    cutoff_bin = count_bins[np.cumsum(distinct_counts) >= frequent_tokens].max(
        initial=0
    )
    top_tokens = (
        counts.where(count_bin >= int(cutoff_bin))
        .orderBy(desc("count"), "token")
        .limit(frequent_tokens)
        .toArrow()
    )
    suffix_counts = np.bincount(suffixes, totals, _NUM_SUFFIX_BUCKETS)
    return Vocabulary(
        architecture,
        top_tokens["token"].to_numpy(),
        top_tokens["count"].to_numpy(),
        suffix_counts,
    )


def _run_averaging_round(
    texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Train one replica per task and return the average of their parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = vocabulary.network(weights)
        rng = np.random.default_rng(0)
        num_tokens = 0
        optimiser = Adam([network.flat], learning_rate)
        for batch in batches:
            for rows in split_into_slices(batch["text"]):
                examples, ranks = vocabulary.examples(_tokenize(batch["text"][rows]))
                order = rng.permutation(len(ranks))
                num_tokens = num_tokens + len(ranks)
                for start in range(0, len(order), _BATCH_TOKENS):
                    optimiser.step(
                        [
                            network.gradient(
                                examples.take(order[start : start + _BATCH_TOKENS])
                            )
                        ]
                    )
        weighted_deltas = np.append(
            (network.flat - weights) * np.float64(num_tokens), num_tokens
        )
        changed_indices = np.flatnonzero(
            np.abs(weighted_deltas) > _EPSILON * num_tokens
        )
        yield pa.record_batch(
            {"position": changed_indices, "moved": weighted_deltas[changed_indices]}
        )

    delta_sums = (
        map_batches(texts, train_partition, "position BIGINT, moved DOUBLE")
        .groupBy("position")
        .sum("moved")
        .toArrow()
    )
    weighted_deltas = np.zeros(len(weights) + 1)
    weighted_deltas[delta_sums[0].to_numpy()] = delta_sums[1].to_numpy()
    return (weights + weighted_deltas[:-1] / max(weighted_deltas[-1], 1)).astype(
        np.float32
    )


def train_masked_model(
    docs: DataFrame,
    architecture: NetworkConfig = NetworkConfig(),
    *,
    epochs: int = 1,
    rounds: int = 4,
    frequent_tokens: int = MAX_FREQUENT_TOKENS,
) -> MaskedLanguageModel:
    """Count and train on every token in ``text``. Each epoch shards the texts across ``rounds`` averaging rounds.

    Null and empty texts have no effect, and duplicate rows are counted each time they occur. Token counts are exact;
    the weights depend slightly on how the texts are partitioned.
    """
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = map_batches(texts, _count_tokens, "token BIGINT, count BIGINT")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(counts, architecture, frequent_tokens)
    network = vocabulary.network()
    network.initialise(vocabulary.output_counts)
    weights = network.flat
    shard_id = pmod(xxhash64("text"), lit(rounds))
    for step in range(epochs * rounds):
        learning_rate = _LEARNING_RATE * (1 - step / (epochs * rounds)) ** 2
        weights = _run_averaging_round(
            texts.where(shard_id == step % rounds), vocabulary, weights, learning_rate
        )
    return MaskedLanguageModel(vocabulary, weights, counts)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``n_tokens``, total ``log_likelihood`` and ``pseudo_perplexity`` for each ``doc_id``.

    Lower perplexity means a text is more similar to the training corpus. Texts with no tokens, including nulls, have a
    log-likelihood of zero and a null perplexity. Rows with a null id are dropped, and rows that share an id are treated
    as one document. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    weights = model.weights

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = _tokenize(batch["text"])
        network = vocabulary.network(weights)
        examples, ranks = vocabulary.examples(tokens)
        is_frequent = ranks >= 0
        rare_indices = np.flatnonzero(ranks < 0)
        log_probs = -np.log(
            vocabulary.output_counts[examples.classes, examples.members]
        )
        log_probs[is_frequent] += np.log(vocabulary.counts[ranks[is_frequent]])
        for minibatch in np.array_split(
            np.argsort(examples.classes, kind="stable"),
            1 + len(log_probs) // _BATCH_TOKENS,
        ):
            log_probs[minibatch] += network.log_probabilities(examples.take(minibatch))
        doc_log_probs = np.bincount(tokens.owners, log_probs, len(batch)).astype(
            np.float64
        )
        rare_tokens = to_list_array(
            np.searchsorted(rare_indices, tokens.bounds), tokens.hashes[rare_indices]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.counts,
            "known": doc_log_probs,
            "rare": rare_tokens,
        }
        yield pa.record_batch(columns)

    def build() -> DataFrame:
        schema = "doc_id BIGINT, n_tokens BIGINT, known DOUBLE, rare ARRAY<BIGINT>"
        partial_scores = materialize(
            map_slices(deduplicate_by_doc_id(docs), "text", score_batch, schema)
        )
        rare_counts = partial_scores.selectExpr(
            "doc_id", "explode(rare) AS token"
        ).join(model.counts, "token", "left")
        rare_log_counts = rare_counts.groupBy("doc_id").agg(
            expr(f"sum(ln(coalesce(count, {_UNSEEN_PSEUDOCOUNT}D))) AS joined")
        )
        totals = partial_scores.join(rare_log_counts, "doc_id", "left").withColumn(
            "total", expr("known + coalesce(joined, 0)")
        )
        return totals.selectExpr(
            "doc_id",
            "n_tokens",
            "total AS log_likelihood",
            "exp(-try_divide(total, n_tokens)) AS pseudo_perplexity",
        )

    return materialize_with_cleanup(docs.sparkSession, build)
