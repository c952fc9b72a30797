"""Score texts with a causal self-attention model trained on the corpus itself.

Training runs for one epoch over every subword of every training text. The texts are randomly split
into a few phases of increasing size. In each phase, all tasks start from the same parameters and
run Adam on their own partition, and Spark averages the updates. The short early phases establish a
shared representation before the tasks' local models can diverge.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.llm.attention import MAX_WEIGHT, Network, Shape
from stockpot.llm.batches import slice_batches_by_bytes, lengths_to_offsets
from stockpot.llm.columns import random_fraction, row_key, text_or_empty
from stockpot.llm.fitting import Adam
from stockpot.llm.subwords import (
    DEFAULT_RANKS,
    ID_TYPE,
    encode_texts,
    read_subwords,
    unpack,
)
from stockpot.llm.unigrams import count_words, with_unigram_scores


class TrainingPhase(NamedTuple):
    """One phase of the epoch: the cumulative fraction of texts and the initial learning rate."""

    until: float
    rate: float


SCHEDULE = (
    TrainingPhase(0.02, 0.03),
    TrainingPhase(0.15, 0.02),
    TrainingPhase(1.0, 0.012),
)
BATCH_WINDOWS = 96
_RATE_DECAY_STEPS = 400
_PSEUDO_COUNT = 0.05
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters plus each token id's unigram probability, embedding index and class.

    The last id is the boundary token. It pads the context before a text and is the final target.
    """

    shape: Shape
    parameters: np.ndarray
    shares: np.ndarray
    embedding_of: np.ndarray
    class_of: np.ndarray

    @property
    def boundary(self) -> int:
        """The token id that marks the start and end of every text."""
        return len(self.shares) - 1

    def network(self) -> Network:
        """Return a working copy of the network."""
        class_priors = np.bincount(self.class_of, self.shares, self.shape.classes)
        return Network(self.shape, self.parameters, class_priors)


class Windows:
    """Sliding windows over a batch of texts. Each subword and end token is a target exactly once.

    Each window reuses the last ``overlap`` subwords of the previous window as context and never
    crosses into another text.
    """

    def __init__(self, model: LanguageModel, packed_ids: pa.Array) -> None:
        self._model = model
        context_len = model.shape.overlap + 1
        stride = model.shape.stride
        # One run of boundary tokens pads both a text's last window and the next text's context.
        padding = np.full(max(context_len, stride), model.boundary, ID_TYPE)
        padded, self.lengths = unpack(packed_ids, padding.tobytes())
        self._view = sliding_window_view(padded, context_len + stride)
        counts = self.lengths // stride + 1
        self.text_no = np.repeat(np.arange(len(counts)), counts)
        offsets = (
            np.arange(len(self.text_no)) - lengths_to_offsets(counts)[self.text_no]
        ) * stride
        text_starts = lengths_to_offsets(self.lengths + len(padding)) + len(padding)
        self._starts = text_starts[self.text_no] + offsets - context_len
        self._predicted = np.minimum(self.lengths[self.text_no] + 1 - offsets, stride)

    def __len__(self) -> int:
        return len(self.text_no)

    def batches(
        self, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield mini-batches of embedding indices, target ids and a mask of non-padding targets."""
        shape = self._model.shape
        ids = self._view[self._starts[order]]
        masks = np.tri(shape.stride, dtype=bool).take(
            self._predicted[order] - 1, axis=0
        )
        n_batches = math.ceil(len(order) / BATCH_WINDOWS)
        for batch, mask in zip(
            np.array_split(ids, n_batches), np.array_split(masks, n_batches)
        ):
            yield self._model.embedding_of.take(batch[:, :-1]), batch[
                :, shape.overlap + 1 :
            ], mask


def _count_subwords(encoded: DataFrame, boundary_id: int) -> np.ndarray:
    """Count the occurrences of each token id, including one boundary token per text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(boundary_id + 1, np.int64)
        for batch in slice_batches_by_bytes(batches, "subwords", _SLICE_BYTES):
            counts += np.bincount(unpack(batch["subwords"])[0], minlength=len(counts))
            counts[boundary_id] += len(batch)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial = encoded.select("subwords").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    totals = partial.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["id"].to_numpy(), totals["count"].to_numpy(), boundary_id + 1
    )


def _init_model(
    counts: np.ndarray, subwords: list[bytes], shape: Shape, seed: int
) -> LanguageModel:
    """Initialize from unigram counts. Classes are alphabetical ranges of equal probability mass."""
    probs = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum()
    ranks = np.argsort(np.argsort(-probs, kind="stable"))
    vocab = [*subwords, b""]
    sorted_ids = sorted(range(len(vocab)), key=vocab.__getitem__)
    class_ids = np.empty(len(probs), np.intp)
    class_ids[sorted_ids] = shape.classes * (
        np.cumsum(probs[sorted_ids]) - probs[sorted_ids] / 2
    )
    embedding_indices = np.minimum(ranks, shape.embeddings - 1)
    return LanguageModel(
        shape, shape.initial(seed), probs, embedding_indices, class_ids
    )


def _train_phase(
    encoded: DataFrame, model: LanguageModel, lr: float, seed: int
) -> LanguageModel:
    """Train on each partition independently and average the updates, weighted by window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.network()
        rng = np.random.default_rng(seed)
        n_windows = 0
        optimizer = Adam(network.parameters)
        for batch in slice_batches_by_bytes(batches, "subwords", _SLICE_BYTES):
            windows = Windows(model, batch["subwords"])
            n_windows += len(windows)
            for inputs, targets, mask in windows.batches(rng.permutation(len(windows))):
                gradient = network.gradient(inputs, model.class_of.take(targets), mask)
                optimizer.step(
                    gradient, lr / math.sqrt(1 + optimizer.steps / _RATE_DECAY_STEPS)
                )
                network.parameters.clip(-MAX_WEIGHT, MAX_WEIGHT, out=network.parameters)
        if n_windows:
            delta = (network.parameters - model.parameters).astype(np.float64)
            weight = np.full(len(delta), n_windows)
            yield pa.record_batch(
                {"no": np.arange(len(delta)), "change": delta, "read": weight}
            )

    deltas = encoded.select("subwords").mapInArrow(
        train_partition, "no long, change double, read long"
    )
    weighted_mean = F.sum(F.col("change") * F.col("read")) / F.sum("read")
    mean_deltas = deltas.groupBy("no").agg(weighted_mean.alias("change")).toArrow()
    parameters = model.parameters.copy()
    parameters[mean_deltas["no"].to_numpy()] += mean_deltas["change"].to_numpy()
    return replace(model, parameters=parameters)


def train(
    encoded: DataFrame,
    subwords: list[bytes],
    shape: Shape = Shape(),
    schedule: Sequence[TrainingPhase] = SCHEDULE,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on all (``key``, ``subwords``) rows. Empty input yields a near-uniform model.

    As with any local SGD scheme, the result depends on how the rows are partitioned.
    """
    model = _init_model(_count_subwords(encoded, len(subwords)), subwords, shape, seed)
    rand, start = random_fraction(seed, "key"), 0.0
    for end, lr in schedule:
        model = _train_phase(
            encoded.filter((rand >= start) & (rand < end)), model, lr, seed
        )
        start = end
    return model


def score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``subwords`` with their log10 probability ``score`` and their count ``n_subwords``.

    Both include the end-of-text token. A text's score is independent of other rows, so duplicate
    texts within a batch are scored only once.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.network()
        log_priors = np.log(model.shares).astype(np.float32)
        ones = np.ones(model.shape.stride, np.float32)
        for batch in slice_batches_by_bytes(batches, "subwords", _SLICE_BYTES):
            distinct = batch["subwords"].dictionary_encode()
            windows, window_scores = Windows(model, distinct.dictionary), []
            for inputs, targets, mask in windows.batches(np.arange(len(windows))):
                log_probs = network.log_boosts(inputs, model.class_of.take(targets))
                log_probs += log_priors.take(targets)
                log_probs *= mask
                window_scores.append(log_probs @ ones)
            scores = np.bincount(
                windows.text_no, np.concatenate(window_scores)
            ) / math.log(10)
            results = [
                pc.take(col, distinct.indices) for col in (scores, windows.lengths + 1)
            ]
            yield pa.record_batch(
                [*batch.drop_columns("subwords").columns, *results], schema.names
            )

    schema = (
        encoded.drop("subwords").schema.add("score", "double").add("n_subwords", "long")
    )
    return encoded.mapInArrow(score_partition, schema)


def score_corpus(
    documents: DataFrame,
    held_out: Column,
    ranks_path: str = DEFAULT_RANKS,
    shape: Shape = Shape(),
    seed: int = 0,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score every document.

    Returns ``doc_id``, ``held_out``, the metrics from ``with_unigram_scores``, the attention
    model's log10 probability ``score``, ``n_subwords`` and the per-subword ``perplexity``. An empty
    text is scored on its end-of-text token alone. Training rows are not deduplicated.
    """
    subwords = read_subwords(ranks_path)
    flagged = documents.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    unigrams = count_words(flagged.filter(~F.col("held_out")))
    texts = flagged.select(
        row_key().alias("key"), "held_out", text_or_empty().alias("text")
    )
    encoded = encode_texts(texts, subwords, unigrams.common)
    model = train(encoded.filter(~F.col("held_out")), subwords, shape, seed=seed)
    return with_unigram_scores(
        score(encoded.drop("rare_words"), model), encoded, unigrams
    ).select(
        F.col("key.id").alias("doc_id"),
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        F.pow(10.0, -F.col("score") / F.col("n_subwords")).alias("perplexity"),
    )
