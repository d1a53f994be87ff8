"""Two-stage language identification: one-vs-rest for the family, then one-vs-one for the language within it.

All classifiers are linear SVMs over hashed character n-grams. Each pairwise classifier is trained only on its two
languages, so its weights capture the features that distinguish closely related languages rather than shared ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    inline,
    lit,
    xxhash64,
)

from tidemark.llm.batches import (
    apply_to_slices,
    to_list_array,
    offsets,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from tidemark.llm.characters import LETTER, MARK, CharacterBatch
from tidemark.llm.learning import sigmoid, softmax

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code. Each unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 3
_COST, _EPOCHS = 4.0, 10
# Sigmoid slope for converting SVM margins to confidence scores. A margin of 1 maps to 0.95.
_SLOPE = 3.0
_MAX_EXCERPT_WORDS = 6

type SparseRow = tuple[np.ndarray, np.ndarray]


def _extract_features(characters: CharacterBatch) -> np.ndarray:
    """Return one unit vector per text: the square roots of the relative frequencies of its hashed letter n-grams."""
    in_word = characters.kinds >= MARK
    codes = characters.codes * in_word
    ngram_hashes = np.zeros(len(codes), np.uint32)
    counts = 0
    for order in range(_MAX_NGRAM_SIZE):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[characters.bounds[:-1]] = 0
        ngram_hashes = (prefix_hashes ^ (prefix_hashes >> 15) ^ codes) * np.uint32(
            0x9E3779B1 + 2 * order
        )
        counts += characters.histograms(
            ngram_hashes >> (32 - _FEATURE_BITS), _NUM_FEATURES
        )
    # Ignore n-grams with no letters, which hash to zero.
    counts[:, 0] = 0
    return np.sqrt(
        counts.astype(np.float32)
        / np.maximum(counts.sum(axis=1, keepdims=True), 1).astype(np.float32)
    )


def _fit_svm(
    rows: list[SparseRow], is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Fit binary linear SVM weights by dual coordinate descent on the hinge loss (Hsieh et al., 2008)."""
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(np.flatnonzero(is_positive | is_negative)).tolist():
            (columns, values), sign = rows[i], 1.0 if is_positive[i] else -1.0
            dual = min(
                max(duals[i] + 1 - sign * float(weights[columns] @ values), 0.0), _COST
            )
            if dual != duals[i]:
                weights[columns] += (dual - duals[i]) * sign * values
                duals[i] = dual
    return weights


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related languages. ``duels`` holds one row of one-vs-one weights per pair, in ``combinations`` order."""

    name: str
    languages: tuple[str, ...]
    duels: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top language by one-vs-one vote and its lowest pairwise confidence. Margins break ties."""
        num_languages = len(self.languages)
        first, second = np.triu_indices(num_languages, 1)
        probs = np.ones((len(features), num_languages, num_languages))
        probs[:, first, second] = sigmoid(_SLOPE * (features @ self.duels.T))
        probs[:, second, first] = 1 - probs[:, first, second]
        best_indices = ((probs > 0.5).sum(axis=2) + probs.mean(axis=2)).argmax(axis=1)
        return np.array(self.languages, object)[best_indices], probs[
            np.arange(len(features)), best_indices
        ].min(axis=1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A two-stage language classifier. ``against_others`` holds one row of one-vs-rest weights per family."""

    families: tuple[LanguageFamily, ...]
    against_others: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted family, language and confidence score for each text."""
        characters = CharacterBatch(texts)
        family_names, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(characters)
            has_letter = (
                np.maximum.reduceat(characters.kinds, characters.bounds[:-1]) >= LETTER
            )
            family_probs = softmax(
                _SLOPE / 2 * (features @ self.against_others.T), axis=1
            )
            for family_index, family in enumerate(self.families):
                in_family = has_letter & (family_probs.argmax(axis=1) == family_index)
                languages[in_family], confidence = family.decide(features[in_family])
                family_names[in_family], scores[in_family] = (
                    family.name,
                    family_probs[in_family, family_index] * confidence,
                )
        return to_struct_array(
            family=pa.array(family_names, pa.string()),
            lang_pred=pa.array(languages, pa.string()),
            score=scores.round(4),
        )


def _sample_excerpt(text: str) -> str:
    """Sample a few consecutive words deterministically, based on the text's checksum."""
    words = text.split()
    checksum = zlib.crc32(text.encode())
    start = checksum // _MAX_EXCERPT_WORDS % max(len(words), 1)
    return " ".join(words[start : start + 1 + checksum % _MAX_EXCERPT_WORDS])


def _build_examples(texts: pa.Array) -> pa.ListArray:
    """Build sparse features for each full text and for an excerpt, so the classifiers also handle short texts."""
    features = _extract_features(
        CharacterBatch(
            [
                variant
                for text in texts.to_pylist()
                for variant in (text, _sample_excerpt(text))
            ]
        )
    )
    rows, columns = np.nonzero(features)
    row_offsets = offsets(np.bincount(rows, minlength=len(features)))
    sparse_rows = to_struct_array(
        columns=to_list_array(row_offsets, columns.astype(np.int16)),
        values=to_list_array(row_offsets, features[rows, columns]),
    )
    return to_list_array(np.arange(0, len(features) + 1, 2), sparse_rows)


def _sample_training_data(docs: DataFrame, max_rows: int) -> pa.Table:
    """Collect training examples from at most ``max_rows`` texts, sampled by hash and roughly balanced by language."""
    labelled_docs = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).where("lang IS NOT NULL")
    hashed_docs = labelled_docs.where(col("text").rlike(r"\p{L}")).withColumn(
        "ticket", xxhash64("text") / 2.0**64 + 0.5
    )
    lang_stats = (
        hashed_docs.groupBy("lang")
        .agg(approx_count_distinct("ticket"), F.min("ticket"))
        .take(max_rows + 1)
    )
    if len(lang_stats) > max_rows:
        raise ValueError(
            f"{max_rows} training rows are fewer than the languages to learn"
        )
    thresholds = [
        (lang, max(min_hash, max_rows / len(lang_stats) / num_texts))
        for lang, num_texts, min_hash in lang_stats
    ]
    threshold = (
        create_map(*map(lit, chain(*thresholds)))[col("lang")]
        if thresholds
        else lit(1.0)
    )
    candidate_docs = hashed_docs.withColumn("ticket", col("ticket") / threshold).where(
        "ticket <= 1"
    )
    sampled_docs = candidate_docs.distinct().orderBy("ticket", "lang").limit(max_rows)
    examples = apply_to_slices(
        _build_examples,
        "ARRAY<STRUCT<columns ARRAY<SHORT>, values ARRAY<FLOAT>>>",
        col("text"),
    )
    featurised_docs = sampled_docs.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    ).withColumn("examples", examples)
    sample = featurised_docs.select("ticket", "lang", inline("examples")).toArrow()
    return sample.sort_by([("ticket", "ascending"), ("lang", "ascending")])


def train_language_identifier(
    docs: DataFrame,
    max_training_rows: int = 6_000,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns of at most ``max_training_rows`` documents, balanced by language.

    ``families`` maps each family name to space-separated language codes. Rows with a null language or no letters are
    skipped, and duplicate texts count once. With no training data, the model predicts ``und`` for every text.
    """
    sample = _sample_training_data(docs, max_training_rows)
    labels = np.array(sample["lang"].to_pylist(), object)
    rows = [
        (columns.values.to_numpy().astype(np.intp), values.values.to_numpy())
        for columns, values in zip(sample["columns"], sample["values"])
    ]
    family_by_language = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    family_models, one_vs_rest_weights = [], []
    for name, languages in languages_by_family.items():
        in_family = np.isin(labels, languages)
        one_vs_rest_weights.append(_fit_svm(rows, in_family, ~in_family))
        pairwise_weights = [
            _fit_svm(rows, labels == lang_a, labels == lang_b)
            for lang_a, lang_b in combinations(languages, 2)
        ]
        family_models.append(
            LanguageFamily(
                name,
                tuple(languages),
                np.array(pairwise_weights, np.float32).reshape(-1, _NUM_FEATURES),
            )
        )
    return LanguageIdentifier(tuple(family_models), np.array(one_vs_rest_weights))


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``family``, ``lang_pred`` and a confidence ``score`` from 0 to 1 to ``docs``, based on each full text.

    Rows are classified independently, with no shuffle. Null texts and texts with no letters get ``und`` and a score
    of 0. Exact ties resolve to the language code that sorts first.
    Duplicate rows and null ids are preserved, existing output columns are replaced, and empty input gives empty output.
    """
    prediction = apply_to_slices(
        model.predict, "family STRING, lang_pred STRING, score DOUBLE", sanitize_text()
    )
    return with_struct_fields(docs, prediction)
