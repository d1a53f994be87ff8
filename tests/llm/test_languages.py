"""Tests for language identification within language families."""

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm.languages import identify_languages, train_language_identifier
from tidemark.runtime import create_local_df

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(600 if lang == "en" else 30)
    ]
    invalid_rows = [(None, "it"), ("123 !", "pt"), (generate_prose(0), None)]
    return train_language_identifier(
        with_conflicting_columns(
            create_local_df(spark, rows * 2 + invalid_rows, LABELLED_SCHEMA)
        ),
        200,
    )


def test_each_family_has_one_pairwise_classifier(model):
    actual = [
        (family.name, family.languages, len(family.duels)) for family in model.families
    ]
    assert actual == [("germanic", ("de", "en"), 1), ("romance", ("es", "fr"), 1)]


@pytest.mark.parametrize(("length", "accuracy"), [(60, 1.0), (5, 0.9)])
def test_held_out_accuracy(spark, model, length, accuracy):
    labels = dict(enumerate([*SYLLABLES] * 30))
    docs = documents(
        spark,
        [
            (doc_id, generate_prose(1_000 + doc_id, length, lang))
            for doc_id, lang in labels.items()
        ],
    )
    assert len(
        collect_by_id(identify_languages(docs, model), "lang_pred").items()
        & labels.items()
    ) >= accuracy * len(labels)


def test_handles_edge_case_rows(spark, model):
    mostly_french = generate_prose(1, 500) + generate_prose(2, 100_000, "fr")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́"),
        (4, mostly_french),
        *[(None, generate_prose(3, 30, "es").upper())] * 2,
    ]
    actual = collect_sorted_rows(
        identify_languages(documents(spark, rows), model),
        "doc_id",
        "lang_pred",
        "round(score)",
    )
    assert actual == [
        (None, "es", 1),
        (None, "es", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "fr", 1),
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "predicted"), [([], "und"), ([(generate_prose(1), "tlh")], "tlh")]
)
def test_trains_on_empty_or_single_language_data(spark, rows, predicted):
    model = train_language_identifier(create_local_df(spark, rows, LABELLED_SCHEMA))
    assert collect_by_id(
        identify_languages(documents(spark, [(1, "word")]), model), "lang_pred"
    ) == {1: predicted}
