"""Helpers for building small test corpora. All text is synthetic, generated from syllables."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.runtime import create_local_df

SYLLABLES = {
    "en": "th he in er an re on at ing ly wh sh ou ed".split(),
    "de": "en er ch ein ung sch ie ge ver keit ü ä ß te".split(),
    "fr": "le on ou ai eau que ment é è ç an en oi eux".split(),
    "es": "os as ción que mente ñ ll ar es ado ue ó rr la".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = "score row group block words spans start seed doc count partition rank notices token_ids".split()


def words(seed: int, count: int, language: str = "en") -> list[str]:
    """Generate random words, with short words occurring most often."""
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]


def generate_prose(seed: int, count: int = 80, language: str = "en") -> str:
    """Generate ``count`` random words, grouped into sentences."""
    tokens = words(seed, count, language)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def generate_junk_text(seed: int) -> str:
    """Generate low-quality text: pipe-separated, uppercase with exclamation marks, or a single repeated word."""
    tokens = words(seed, 60)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:1] * 60)][
        seed % 3
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with those the operators use."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(3)
    )


def collect_by_id(df: DataFrame, expression: str) -> dict:
    """Collect the values of a SQL expression into a dict keyed by ``doc_id``."""
    return dict(df.selectExpr("doc_id", expression).collect())
