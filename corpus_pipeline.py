"""Pipeline that turns raw documents into token ids for language model training.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory containing the quality
labels and the benchmark. All stages but the last preserve the input columns, regardless of their names. Texts are
never truncated, nulls in other columns have no effect, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, size

from tidemark.llm import jobs
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.personal_data import redact_personal_data
from tidemark.llm.quality import filter_by_quality
from tidemark.llm.staging import materialize_with_cleanup, materialize
from tidemark.llm.tokenization import round_trip
from tidemark.runtime import ensure_parallelism


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents and drop the documents that fail them.

    Rows are scored independently, and null text is treated as empty. If no rules are learned, all rows are kept.
    """
    return filter_by_quality(
        docs, jobs.build_quality_model(spark, docs, sf_dir), jobs.QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null and empty texts count as duplicates of each other. Rows are deduplicated by id, and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts never match. Rows that share an id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates, and null text stays null.
    """
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the original text).

    All rows are kept, and null or empty text yields no tokens. Existing columns with these names are overwritten,
    and any ``decoded`` column is dropped.
    """
    encoded_df = round_trip(docs, jobs.load_tokenizer_model())
    summary_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "lossless": expr("decoded = coalesce(text, '')"),
    }
    return encoded_df.withColumns(summary_cols).drop("decoded")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next to read."""

    def apply_stages() -> DataFrame:
        docs = ensure_parallelism(jobs.read_table(spark, sf_dir, "documents"))
        for stage_index, (_, stage) in enumerate(STAGES):
            docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
        return docs

    return materialize_with_cleanup(spark, apply_stages)
