"""Job entry points that run each operator on a corpus, given a Spark session and the corpus folder.

The folder contains Parquet tables: ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``). Jobs never write
to it. If an operator returns text or long arrays, its job reports counts and digests so that runs can be compared.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tidemark.llm.decontamination import build_contamination_report, find_overlaps
from tidemark.llm.languages import identify_languages, train_language_identifier
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.near_duplicates import group_near_duplicates
from tidemark.llm.neighbours import build_index, search
from tidemark.llm.personal_data import BASE_KINDS, find_personal_data
from tidemark.llm.piece_model import PieceModel, read_piece_model
from tidemark.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tidemark.llm.quality import score_quality, train_quality_model
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.rules import RuleEnsemble
from tidemark.llm.staging import materialize_with_cleanup
from tidemark.llm.tokenization import round_trip
from tidemark.runtime import ensure_parallelism

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a boolean column that flags documents in the given held-out fold."""
    return (
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
    ).alias("held_out")


def build_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> RuleEnsemble:
    """Train a rule ensemble on ``docs`` using the corpus labels, holding out a quarter of them."""
    return train_quality_model(
        docs, read_table(spark, folder, "labels").where(~_in_fold(2, 4))
    )


def load_tokenizer_model(tokenizer_folder: str | None = None) -> PieceModel:
    """Load the 32,000-piece SentencePiece model from ``tokenizer_folder``, defaulting to ``$TOKENIZER_DIR``."""
    return read_piece_model(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = _read_documents(spark, folder)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, build_quality_model(spark, docs, folder)).select(
        "doc_id", _in_fold(2, 4), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return group_near_duplicates(_read_documents(spark, folder))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(1, 3)
    model = train_language_identifier(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score", "family"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings")
    return materialize_with_cleanup(
        spark,
        lambda: search(build_index(vectors), vectors.where("vec_id % 50 = 0"), count=5),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licences and notice spans (``license:start:end``) as comma-separated strings."""
    return scan_licenses(_read_documents(spark, folder)).selectExpr(
        "doc_id",
        "size(notices) AS n_notices",
        "array_join(array_sort(array_distinct(notices.license)), ',') AS licenses",
        "array_join(transform(notices, n -> concat_ws(':', n.license, n.start, n.end)), ',') AS spans",
        "array_max(notices.reduction) AS best_reduction",
        "array_join(flatten(notices.differences), ' ') AS differences",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by base kind, and its PII spans formatted as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    docs = _read_documents(spark, folder)
    return materialize_with_cleanup(
        spark, lambda: score_pseudo_likelihood(docs, train_masked_model(docs))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which item it matches."""
    docs = _read_documents(spark, folder)
    return build_contamination_report(
        docs, find_overlaps(docs, read_table(spark, folder, "benchmark"))
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and summarise the result per document."""
    removed_bytes_expr = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeats(_read_documents(spark, folder), window=100).selectExpr(
        "doc_id",
        f"octet_length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece ids and decode it again, returning token counts and digests."""
    return round_trip(
        _read_documents(spark, folder), load_tokenizer_model()
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
