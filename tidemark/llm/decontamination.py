"""Detect benchmark passages in training data using spaced seeds, tolerating word substitutions.

A seed is the hash of the words at the 1 positions of a mask. The 0 positions are wildcards, so a seed still matches
after substitutions that would break every contiguous n-gram. Joining on seeds gives candidate alignments between
documents and benchmark items, which are then verified word by word. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.batches import sanitize_text
from tidemark.llm.staging import materialize_with_cleanup, materialize

# Above this many benchmark seeds, use a shuffle join instead of a broadcast join.
MAX_BROADCAST_SEEDS = 2_000_000


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    ``masks`` must detect every such overlap and have equal weight (number of 1 bits). The defaults are the smallest
    such set of weight seven.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        for substituted in combinations(range(self.window), self.substitutions):
            placements = (
                {start + offset for offset in offsets}
                for offsets in self.offsets
                for start in range(self.window - offsets[-1])
            )
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {substituted} were replaced"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


def _hash_words() -> Column:
    """Lowercase ``text``, split it into alphanumeric words and hash each word."""
    words = regexp_extract_all(lower(sanitize_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _generate_seeds(
    df: DataFrame,
    key_col: str,
    scheme: SeedScheme,
    short_lengths: Sequence[int],
    whole: bool = False,
) -> DataFrame:
    """Generate a ``seed`` for each mask at every ``position`` in ``words`` where the mask fits.

    Each of ``short_lengths`` adds a contiguous mask of that length. If ``whole`` is set, these extra masks apply only
    when they span the entire ``words`` array.
    """
    masks = [(offsets, "true") for offsets in scheme.offsets]
    masks += [
        (range(length), f"size(words) = {length}" if whole else "true")
        for length in short_lengths
    ]
    seed_exprs = [
        f"IF({condition} AND position + {offsets[-1]} < size(words),"
        f" xxhash64({mask_index}, {', '.join(f'words[position + {offset}]' for offset in offsets)}), NULL)"
        for mask_index, (offsets, condition) in enumerate(masks)
    ]
    positions = df.selectExpr(
        key_col, "words", "explode(sequence(0, size(words))) AS position"
    )
    return positions.selectExpr(
        key_col, "position", f"explode(array({', '.join(seed_exprs)})) AS seed"
    )


def _verify_alignments(candidates: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Keep alignments with enough matching words in at least one window, and return the span those windows cover."""
    matches = candidates.selectExpr(
        "doc_id",
        "item_id",
        "shift",
        "size(item_words) AS item_size",
        f"least({scheme.window - scheme.substitutions}, size(item_words)) AS needed",
        "filter(sequence(0, size(item_words) - 1), at -> get(words, at + shift) = item_words[at]) AS equal",
    )
    window_start_expr = (
        f"(at, i) -> IF(get(equal, i + needed - 1) - at < {scheme.window}, i, NULL)"
    )
    windows = matches.withColumn(
        "opening", expr(f"transform(equal, {window_start_expr})")
    )
    spans = windows.selectExpr(
        "*", "array_min(opening) AS low", "array_max(opening) + needed - 1 AS high"
    )
    return spans.where("low IS NOT NULL").selectExpr(
        "doc_id",
        "item_id",
        "equal[low] + shift AS doc_start",
        "equal[low] AS item_start",
        "equal[high] - equal[low] + 1 AS n_words",
        "high - low + 1 AS n_equal",
        "(high - low + 1) / item_size AS item_share",
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per alignment where a document overlaps an item in ``benchmark`` (``item_id``, ``text``).

    ``doc_start`` and ``item_start`` are the overlap's zero-based word offsets. ``n_words`` is its length, ``n_equal``
    its number of matching words, and ``item_share`` that number as a fraction of the item's length. Matching ignores
    case and punctuation. Items too short to allow substitutions must match in full, and may be as short as one word.
    Null and empty texts never match, duplicate rows count once, and null ids are treated like any other id.
    Texts are never truncated, other columns are ignored, and the result is empty if either input is empty.

    Document seeds are probed as they are generated, so only the resulting candidate alignments are shuffled.
    """

    def build_overlaps() -> DataFrame:
        items = benchmark.select("item_id", _hash_words().alias("words")).distinct()
        items = materialize(items.withColumn("item", xxhash64("words")))
        item_length = size("words")
        min_mask_length = min(offsets[-1] + 1 for offsets in scheme.offsets)
        short_lengths_agg = collect_set(
            when(item_length.between(1, min_mask_length - 1), item_length)
        )
        total_words, short_lengths = items.agg(
            F.sum(item_length), sort_array(short_lengths_agg)
        ).first()
        item_seeds = _generate_seeds(
            items, "item", scheme, short_lengths, whole=True
        ).withColumnRenamed("position", "item_position")
        if (total_words or 0) * len(scheme.masks) <= max_broadcast_seeds:
            item_seeds = broadcast(item_seeds)

        keyed_docs = docs.select("doc_id", xxhash64("doc_id").alias("doc"), "text")
        seed_matches = _generate_seeds(
            keyed_docs.withColumn("words", _hash_words()), "doc", scheme, short_lengths
        ).join(item_seeds, "seed")
        alignments = materialize(
            seed_matches.selectExpr(
                "doc", "item", "position - item_position AS shift"
            ).distinct()
        )
        candidate_docs = keyed_docs.join(
            alignments.select("doc"), "doc", "left_semi"
        ).withColumn("words", _hash_words())
        candidates = alignments.join(
            items.withColumnRenamed("words", "item_words"), "item"
        ).join(candidate_docs, "doc")
        return _verify_alignments(candidates, scheme).distinct()

    return materialize_with_cleanup(docs.sparkSession, build_overlaps)


def build_contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, the number of matched items and the top overlap.

    ``item_id``, ``n_equal`` and ``item_share`` describe the overlap with the most matching words. Ties are broken by
    the smallest item id.
    """
    top_overlap = F.min(
        struct(-col("n_equal"), "item_id", "n_equal", "item_share")
    ).alias("worst")
    overlap_stats = overlaps.groupBy(col("doc_id").alias("found_id")).agg(
        count_distinct("item_id").alias("n_items"), top_overlap
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(overlap_stats, expr("doc_id <=> found_id"), "left")
        .selectExpr(
            "doc_id",
            "worst IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "worst.item_id",
            "coalesce(worst.n_equal, 0) AS n_equal",
            "coalesce(worst.item_share, 0) AS item_share",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose id has an overlap with the benchmark, leaving the other rows unchanged."""
    overlaps = find_overlaps(docs, benchmark)
    return docs.join(
        overlaps, docs["doc_id"].eqNullSafe(overlaps["doc_id"]), "left_anti"
    )
