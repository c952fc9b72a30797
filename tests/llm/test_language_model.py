"""Test the attention model against finite differences and a per-token reference implementation."""

import math
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from stockpot.llm import language_model, subwords, unigrams
from stockpot.llm.attention import Network, Shape
from stockpot.llm.columns import in_fold, row_key, text_or_empty
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    run_reference_sql,
    words_of,
)

SMALL_SHAPE = Shape(width=4, overlap=2, stride=3, classes=5, embeddings=7)


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.read_subwords()


def encode_documents(documents, vocabulary, word_counts=None):
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    word_counts = word_counts or unigrams.count_words(
        documents.filter("doc_id % 2 = 0")
    )
    return subwords.encode_texts(texts, vocabulary, word_counts.common)


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    """A trained model with noise added to its parameters so every component affects the output."""
    corpus = make_corpus(spark, [prose(i) for i in range(60)])
    fitted = language_model.train(encode_documents(corpus, vocabulary), vocabulary)
    noise = (
        np.random.default_rng(0)
        .normal(0, 0.3, len(fitted.parameters))
        .astype(np.float32)
    )
    return replace(fitted, parameters=fitted.parameters + noise)


def next_token_probabilities(model, context: list[int]) -> np.ndarray:
    weights = model.shape.weights(model.parameters.astype(float))
    embeddings = weights.embedding[model.embedding_of[context]]
    scores = (
        embeddings[-1] @ weights.query_key @ embeddings.T
        + weights.distance_bias[: len(embeddings)][::-1]
    )
    attention = np.exp(scores) / np.exp(scores).sum()
    hidden = np.tanh(embeddings[-1] + attention @ embeddings @ weights.value_output)
    probs = model.shares * np.exp(hidden @ weights.class_output)[model.class_of]
    return probs / probs.sum()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.5, len(SMALL_SHAPE.initial(0)))
    priors = rng.dirichlet(np.ones(SMALL_SHAPE.classes))
    inputs = rng.integers(SMALL_SHAPE.embeddings, size=(6, SMALL_SHAPE.window))
    classes = rng.integers(SMALL_SHAPE.classes, size=(6, SMALL_SHAPE.stride))
    mask = rng.random(classes.shape) < 0.8

    def loss(params):
        return (
            -Network(SMALL_SHAPE, params, priors)
            .log_boosts(inputs, classes)[mask]
            .mean()
        )

    steps = 1e-6 * np.eye(len(parameters))
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    actual = Network(SMALL_SHAPE, parameters, priors).gradient(inputs, classes, mask)
    assert actual == pytest.approx(expected, abs=1e-7)


def test_subword_encoding_round_trips(spark, vocabulary):
    for row in collect_rows(
        encode_documents(make_corpus(spark, EDGE_CASE_TEXTS).coalesce(1), vocabulary)
    ):
        text_bytes = b"".join(
            vocabulary[i] for i in np.frombuffer(row["subwords"], "<u2")
        )
        assert text_bytes.decode() == "".join(
            f" {w}" for w in words_of(EDGE_CASE_TEXTS[row["key"]["id"]])
        )


def test_each_subword_is_scored_once_from_preceding_context(spark, vocabulary, model):
    stride = model.shape.stride
    overlap = model.shape.overlap
    boundary_texts = [
        "the " * length for length in (stride - 1, stride, stride + 1, 2 * stride)
    ]
    texts = [*EDGE_CASE_TEXTS[:-1], *boundary_texts, prose(1, 1200)]
    encoded = encode_documents(make_corpus(spark, texts).coalesce(1), vocabulary)
    for row in collect_rows(
        language_model.score(encoded.withColumn("ids", col("subwords")), model)
    ):
        targets = [*np.frombuffer(row["ids"], "<u2").tolist(), model.boundary]
        padded = [model.boundary] * (overlap + 1) + targets
        probs = [
            next_token_probabilities(model, padded[i - i % stride : i + overlap + 1])[
                target
            ]
            for i, target in enumerate(targets)
        ]
        assert row["n_subwords"] == len(targets)
        assert row["score"] == pytest.approx(np.log10(probs).sum(), rel=1e-5)


def test_attention_learns_context_beyond_previous_word(spark):
    rng = random.Random(2)
    animals = ["cat", "dog", "bird", "fish"]
    train_texts = [f"{rng.choice(animals)} and " * 100 for _ in range(1500)]
    corpus = make_corpus(
        spark, ["cat and " * 20, "cat and dog and bird and fish and " * 5, *train_texts]
    )
    scores = language_model.score_corpus(corpus.coalesce(2), col("doc_id") < 2)
    repeated, mixed = scores.filter("held_out").orderBy("doc_id").collect()
    assert repeated.n_subwords == mixed.n_subwords
    assert repeated.score > mixed.score + 10


def test_scores_every_document(documents):
    scores = language_model.score_corpus(documents, in_fold(7, 2)).toArrow()
    ids = scores["doc_id"].to_pylist()
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % i) % 7 == 2 for i in ids]}
    )
    expected = run_reference_sql(
        "unigram_scores", documents=documents.toArrow(), folds=folds
    )
    assert_same_rows(scores.select(list(expected[0])).to_pylist(), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())
    assert np.median(scores.filter(scores["held_out"])["perplexity"]) < 150


def test_broadcast_limit_does_not_affect_subword_ids_or_unigram_scores(
    documents, vocabulary
):
    def score_with_limit(limit: int) -> list[dict]:
        word_counts = unigrams.count_words(documents.filter("doc_id % 2 = 0"), limit)
        assert len(word_counts.common) <= limit
        encoded = encode_documents(documents, vocabulary, word_counts)
        scored = unigrams.with_unigram_scores(encoded, encoded, word_counts)
        return collect_rows(
            scored.select("key", "subwords", "n_tokens", "n_known", "base_score")
        )

    baseline, *limited_results = map(score_with_limit, (10**6, 50, 0))
    for rows in limited_results:
        assert_same_rows(rows, baseline)


def test_empty_training_set_gives_uniform_scores(spark, vocabulary):
    scores = language_model.score_corpus(make_corpus(spark, ["the cat"]), lit(True))
    (row,) = scores.collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    )
    assert row.perplexity == pytest.approx(len(vocabulary), rel=0.2)
