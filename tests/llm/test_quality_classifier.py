"""Tests for random indexing against a reference loop, and for held-out classifier accuracy."""

import numpy as np
import pytest

from stockpot.llm import random_indexing
from stockpot.llm.fitting import fit_temperature, sigmoid
from stockpot.llm.perceptron import fit_perceptron
from stockpot.llm.quality_classifier import fit_quality_classifier, score_quality
from stockpot.llm.random_indexing import RandomIndexing
from stockpot.runtime.execution import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, get_physical_plan, prose

LABEL_SCHEMA = "doc_id bigint, quality int"
SMALL_INDEXING = RandomIndexing(rows=1024, width=16)


def made_up_text(no: int) -> str:
    """Generate synthetic text. Every fourth text is low quality: uppercase, symbol-heavy or repetitive."""
    words = prose(no).split()
    low_quality_variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [word for word in words[:8] for _ in range(10)],
    ]
    return " ".join(words if no % 4 else low_quality_variants[no // 4 % 3])


def test_context_sums_match_reference_loop(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(5))]
    expected = np.zeros((SMALL_INDEXING.rows, SMALL_INDEXING.width), int)
    for text in texts:
        hashes = random_indexing.word_hashes((text or "").encode())
        for columns, sign in random_indexing.index_entries(hashes, SMALL_INDEXING):
            for word_pos, context_pos in np.ndindex(len(hashes), len(hashes)):
                if 0 < abs(word_pos - context_pos) <= SMALL_INDEXING.reach:
                    expected[
                        hashes[word_pos] % SMALL_INDEXING.rows, columns[context_pos]
                    ] += sign
    for num_partitions in (1, len(texts)):
        actual = random_indexing.context_sums(
            make_corpus(spark, texts).repartition(num_partitions), SMALL_INDEXING
        )
        assert expected.any() and np.array_equal(actual, expected)


def test_pooling_covers_all_words_in_long_text():
    embeddings = np.random.default_rng(1).normal(size=(64, 3))
    text = prose(1, 40_000).encode()
    vectors = embeddings[random_indexing.word_hashes(text) % 64]
    moments = (vectors, vectors**2, (vectors[1:] - vectors[:-1]) ** 2)
    expected = np.concatenate([moment.mean(axis=0) for moment in moments])
    assert random_indexing.pool_word_vectors(text, embeddings) == pytest.approx(
        expected
    )
    assert not random_indexing.pool_word_vectors(b" ", embeddings).any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_perceptron_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(3)
    features = rng.choice([-1.0, 1.0], (6000, 2))
    labels = features[:, 0] != features[:, 1]
    probabilities = fit_perceptron(
        features, labels ^ (rng.random(6000) < 0.2)
    ).probabilities(features)
    assert probabilities == pytest.approx(np.where(labels, 0.8, 0.2), abs=0.05)


def test_held_out_accuracy_with_capped_training_sample(spark):
    corpus_df = make_corpus(spark, map(made_up_text, range(900)))
    labels_df = create_local_df(
        spark, [(i, int(i % 4 > 0)) for i in range(600)], LABEL_SCHEMA
    )
    classifier = fit_quality_classifier(corpus_df, labels_df, max_training_rows=300)
    scored_df = score_quality(corpus_df.filter("doc_id >= 600"), classifier)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert (
        np.mean([row.predicted == (row.doc_id % 4 > 0) for row in scored_df.collect()])
        >= 0.98
    )
    refitted = fit_quality_classifier(
        corpus_df.repartition(3), labels_df, max_training_rows=300
    )
    assert np.array_equal(refitted.network.first, classifier.network.first)


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 2),
        ([(0, None), (None, 0), (99, 0)], 1 / 2),
        ([(0, 1), (0, 0), (1, 1)], 3 / 4),
        ([(0, 0), (0, 0), (0, 1)], 1 / 3),
    ],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    corpus_df = make_corpus(spark, ["some words", None, ""])
    classifier = fit_quality_classifier(
        corpus_df, create_local_df(spark, labels, LABEL_SCHEMA), SMALL_INDEXING
    )
    for row in score_quality(corpus_df, classifier, threshold=0.4).collect():
        assert (row.score, row.predicted) == (pytest.approx(score), score >= 0.4)
