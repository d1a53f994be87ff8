"""Text quality scoring with a sparse rule ensemble trained on text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct

from tidemark.llm.batches import sanitize_text
from tidemark.llm.rules import RuleEnsemble, fit_rules
from tidemark.llm.staging import sample_by_hash
from tidemark.llm.text_statistics import STATISTICS, compute_text_statistics


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> RuleEnsemble:
    """Train a quality classifier from ``labels`` (``doc_id``, ``quality``), where 0 is bad and 1 is good.

    At most ``max_training_rows`` documents are sampled by id hash, so the model does not depend on input
    partitioning. Only the sampled ids and labels are broadcast, and text statistics are collected instead of texts.
    Labels that are null, non-binary, conflicting or have no matching document are ignored. Rows are deduplicated
    by ``doc_id``.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).where(
        "quality IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where("quality IN (0, 1)")
    )
    sampled_labels = sample_by_hash(
        consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_training_rows,
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = examples.select(
        "doc_id",
        "quality",
        compute_text_statistics(sanitize_text()).alias("statistics"),
    )
    deduplicated = features.groupBy("doc_id", "quality").agg(
        F.max("statistics").alias("statistics")
    )
    sample = (
        deduplicated.select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_rules(
        {name: sample[name].to_numpy() for name in STATISTICS},
        sample["quality"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is good quality. Requires no shuffle.

    Each row is scored independently, using only its text. Null text is treated as empty, and empty text is scored
    with all statistics set to zero.
    Duplicate rows and null ids are preserved, an existing ``score`` is overwritten, and empty input gives empty output.
    """
    with_statistics = docs.withColumn("score", compute_text_statistics(sanitize_text()))
    return with_statistics.withColumn("score", model.probability(col("score")))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. If the model has no rules, return all rows."""
    if not model.weights:
        return docs
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(col("score") >= threshold).select("row.*")
