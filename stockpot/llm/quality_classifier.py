"""A document quality classifier: a two-layer network over pooled random-indexing word vectors."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col

from stockpot.llm.columns import random_fraction, row_key, text_bytes
from stockpot.llm.perceptron import Perceptron, fit_perceptron
from stockpot.llm.random_indexing import (
    RandomIndexing,
    fit_word_vectors,
    pool_word_vectors,
    pooled_width,
)
from stockpot.llm.relational import broadcast_if_small
from stockpot.runtime.storage import materialize

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size word vector table and the network that classifies the pooled vectors."""

    vectors: np.ndarray
    network: Perceptron


def _make_pooling_fn(
    spark: SparkSession, vectors: np.ndarray
) -> Callable[[pa.Array], np.ndarray]:
    """Broadcast the word vectors and return a function that pools them for a batch of texts."""
    vectors_bc = spark.sparkContext.broadcast(vectors)
    return lambda texts: np.array(
        [pool_word_vectors(text.as_py(), vectors_bc.value) for text in texts]
    )


def _collect_training_sample(
    documents: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray,
    max_rows: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the pooled vectors and labels of at most ``max_rows`` documents to the driver."""
    pool_batch = _make_pooling_fn(documents.sparkSession, vectors)

    @arrow_udf("array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_batch(texts).astype(np.float32)), pa.list_(pa.float32())
        )

    doc_labels = materialize(
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((avg("quality") >= 0.5).alias("positive"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = doc_labels.filter(
        random_fraction(seed, "doc_id") * doc_labels.count() < max_rows
    )
    sort_key = random_fraction(seed + 1, row_key())
    sample = (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .select(
            sort_key.alias("lot"), "positive", featurize(text_bytes()).alias("features")
        )
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
    )
    values = sample["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, pooled_width(vectors)), sample[
        "positive"
    ].to_numpy().astype(bool)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    indexing_config: RandomIndexing = RandomIndexing(),
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityClassifier:
    """Fit word vectors on all texts and the network on ``labels`` (doc_id, quality 0 or 1).

    The network is trained on at most ``max_training_rows`` labelled documents, sampled
    independently of partitioning. Null labels and labels with no matching document are ignored.
    Multiple labels for an id are resolved by majority vote, with ties going to 1. If either class
    is missing, all texts get the same score, which is 0.5 when there are no labels at all.
    """
    vectors = fit_word_vectors(documents, indexing_config)
    features, targets = _collect_training_sample(
        documents, labels, vectors, max_training_rows, seed
    )
    return QualityClassifier(vectors, fit_perceptron(features, targets, seed))


def score_quality(
    documents: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if >= ``threshold``, else 0).

    Uses only the text column and needs no shuffle. A text without words has all-zero features.
    """
    pool_batch = _make_pooling_fn(documents.sparkSession, classifier.vectors)
    network = classifier.network

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(pool_batch(texts)))

    scored = documents.withColumn("score", predict_proba(text_bytes()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
