"""Tests for language identification, evaluated by held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stockpot.llm import language_id, queries
from stockpot.llm.svm import OneVersusOne, SparseRow, fit_linear_svm
from stockpot.runtime.execution import create_local_df
from tests.llm.corpora import SCHEMA, SYLLABLES, make_corpus, get_physical_plan, prose

LANGUAGES = list(SYLLABLES)


def make_multilingual_corpus(spark, seeds):
    rows = [(i, prose(i, 30, LANGUAGES[i % 5]), LANGUAGES[i % 5], "web") for i in seeds]
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def identifier(spark):
    return language_id.fit_language_identifier(
        make_multilingual_corpus(spark, range(200))
    )


def test_svm_finds_maximum_margin():
    points = [[1.0, 0.0], [3.0, 1.0], [-1.0, 0.0], [-4.0, 2.0]]
    rows = [SparseRow(np.arange(2), np.array(point)) for point in points]
    weights = fit_linear_svm(rows, np.array([True, True, False, False]), 2)
    assert weights == pytest.approx([40 / 41, 0], abs=0.01)


def test_tie_resolves_to_first_label():
    labels, probs = OneVersusOne(("a", "b", "c"), np.zeros((3, 2))).decide(
        np.ones((1, 2))
    )
    assert (labels.tolist(), probs.tolist()) == (["a"], [0.5])


def test_distinguishes_languages_within_a_family(spark, identifier):
    labels_by_family = {
        family: classifier.labels for family, classifier in identifier.within.items()
    }
    assert labels_by_family == {
        "germanic": ("de", "en"),
        "romance": ("es", "fr"),
        "like ja": ("ja",),
    }
    predictions = language_id.identify_languages(
        make_multilingual_corpus(spark, range(200, 300)), identifier
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions.collect()
    )
    assert "Exchange" not in get_physical_plan(predictions)


def test_unlisted_languages_are_grouped_by_similarity(spark):
    dialects = {
        "a": ("en", ""),
        "b": ("fr", ""),
        "c": ("en", " yo" * 9),
        "d": ("fr", " ho" * 9),
    }
    rows = [
        (i, prose(i, 30, base_lang) + suffix, name, "web")
        for name, (base_lang, suffix) in dialects.items()
        for i in range(10)
    ]
    model = language_id.fit_language_identifier(create_local_df(spark, rows, SCHEMA))
    assert {classifier.labels for classifier in model.within.values()} == {
        ("a", "c"),
        ("b", "d"),
    }


def test_held_out_accuracy_on_the_sample(spark, sample_dir):
    ground_truth = queries.read_corpus_table(spark, sample_dir)
    held_out = queries.language_predictions(spark, sample_dir).filter("held_out")
    rows = held_out.join(ground_truth, "doc_id").collect()
    assert (
        len(rows) > 20 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.95
    )


def test_prediction_uses_full_text(spark, identifier):
    text = f"{prose(1, 2000, 'en')} {prose(2, 60_000, 'fr')}"
    (row,) = language_id.identify_languages(
        make_corpus(spark, [text]), identifier
    ).collect()
    assert row.lang_pred == "fr"


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    corpus = make_corpus(spark, [None, "", " \n", "123 ½ !? 🌶", prose(5, lang="ja")])
    predictions = language_id.identify_languages(corpus, identifier).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0.0)] * 4
    filtered = language_id.filter_identified(corpus, identifier)
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert filtered.collect() == corpus.collect()[4:]
    assert (
        language_id.filter_identified(corpus, identifier, min_score=1.1).collect() == []
    )


def test_small_training_sample_includes_rare_language(spark):
    corpus = make_corpus(spark, map(prose, range(600))).union(
        make_corpus(spark, [prose(i, lang="de") for i in range(6)], "de")
    )
    models = [
        language_id.fit_language_identifier(
            corpus.repartition(num_partitions), max_training_rows=20
        )
        for num_partitions in (1, 3)
    ]
    assert models[0].within["germanic"].labels == ("de", "en")
    assert np.array_equal(*(model.within["germanic"].weights for model in models))


@pytest.mark.parametrize(
    ("label", "wanted"), [("xx", ("xx", 1.0)), (None, ("und", 0.0))]
)
def test_single_language_or_unlabelled_corpus(spark, label, wanted):
    corpus = make_corpus(spark, ["some words"]).withColumn(
        "lang", lit(label).cast("string")
    )
    model = language_id.fit_language_identifier(corpus)
    (row,) = language_id.identify_languages(corpus, model).collect()
    assert (row.lang_pred, row.score) == wanted
