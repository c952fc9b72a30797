"""Tests for quality metrics against reference SQL and thresholds against NumPy. Low-quality texts are synthetic."""

import numpy as np
import pytest

from stockpot.llm import quality_rules
from stockpot.llm.quality_rules import Signal, apply_quality_rules
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_corpus, get_physical_plan, prose, run_reference_sql

LENGTH_SIGNALS = [Signal("word_length", "word_chars", "n_words", 0.0, two_sided=True)]


def tabular(seed: int) -> str:
    return prose(seed).replace(" ", " |")


def test_metrics_match_reference_sql(documents):
    expected = run_reference_sql("quality_counts", documents=documents.toArrow())
    result_df = apply_quality_rules(documents)
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert "Python" not in get_physical_plan(
        quality_rules.compute_text_metrics(documents)
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a a a",
        "a b c A b c",
        "x|y\nx|y\n \n \nx|y\r\n<é🌶>",
    ]
    rows = quality_rules.compute_text_metrics(make_corpus(spark, texts)).collect()
    assert [row.n_repeat_words for row in rows] == [6, 4, 0, 0, 0]
    assert rows[-1][2:6] == (4, 13, 5, 1)


def test_outliers_are_relative_to_peer_group(spark):
    corpus_df = (
        make_corpus(spark, [tabular(0), *map(prose, range(1, 200))], source="articles")
        .union(make_corpus(spark, map(tabular, range(40)), source="tables"))
        .union(make_corpus(spark, [tabular(0), prose(1)], source=None))
        .union(make_corpus(spark, [tabular(0), prose(1)], lang=None, source="tiny"))
        .union(make_corpus(spark, map(tabular, range(20)), lang="xx", source="half"))
        .union(
            make_corpus(spark, map(tabular, range(10)), lang="xx", source="other half")
        )
        .union(make_corpus(spark, map(prose, range(100)), lang="yy"))
    )
    rejected_df = (
        apply_quality_rules(corpus_df)
        .filter("NOT kept")
        .select("peers.source", "doc_id", "outliers")
    )
    assert set(map(tuple, rejected_df.collect())) == {
        (source, 0, "symbols") for source in ("articles", None, "tiny")
    }


def test_small_corpus_uses_only_base_rules(spark):
    rows = apply_quality_rules(
        make_corpus(spark, [tabular(1), prose(2, 50), prose(3, 49)])
    ).collect()
    assert {row.doc_id: row.kept for row in rows} == {0: True, 1: True, 2: False}


def test_merged_sketches_match_full_dataset_quartiles(spark):
    metrics_df = quality_rules.compute_text_metrics(
        make_corpus(spark, [prose(i, 20) for i in range(401)])
    )
    first_df, second_df = (
        quality_rules.sketch_signals(metrics_df.filter(predicate), LENGTH_SIGNALS)
        for predicate in ("key.id < 100", "key.id >= 100")
    )
    merged_df = quality_rules.merge_sketches(
        first_df.union(second_df), signals=LENGTH_SIGNALS
    )
    (row,) = quality_rules.adaptive_thresholds(
        merged_df, LENGTH_SIGNALS, fence_width=2
    ).collect()
    q1, q3 = np.quantile(
        [r.word_chars / r.n_words for r in metrics_df.collect()], [0.25, 0.75]
    )
    margin = 2 * (q3 - q1)
    assert tuple(row.fences.word_length) == pytest.approx((q1 - margin, q3 + margin))


def test_values_equal_to_threshold_pass(spark):
    assert (
        apply_quality_rules(make_corpus(spark, [prose(1)] * 40), LENGTH_SIGNALS)
        .filter("NOT kept")
        .isEmpty()
    )
