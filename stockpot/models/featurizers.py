"""Fitted featurizers that convert a row's terms to a feature vector.

Each featurizer declares its input ``column`` and converts one Arrow batch of that column
inside a task. ``operators.labelling.select_feature_inputs`` adds those columns to a DataFrame.
"""

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockpot.models.vectors import DenseVectors, SparseVectors, row_numbers

TFIDF = "tfidf"
WORD2VEC = "word2vec"
HASH_BUCKETS = 8000
EMBEDDING_WIDTH = 100
# Minimum document frequency: buckets or terms found in fewer rows are ignored during fitting.
MIN_ROW_FREQUENCY = 5
# Broadcast at most this many word vector values (200 MB); beyond that, use a join.
MAX_BROADCAST_VALUES = 50_000_000


def bucket_column(n_buckets: int) -> str:
    """Return the column name for hashed term counts. Each bucket count needs its own column."""
    return "buckets" if n_buckets == HASH_BUCKETS else f"buckets_{n_buckets}"


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


@dataclass(frozen=True, eq=False)
class TfIdf:
    """Hashed term counts, weighted by each bucket's inverse document frequency."""

    idf: np.ndarray
    method = TFIDF

    @property
    def width(self) -> int:
        """The number of hash buckets."""
        return len(self.idf)

    @property
    def column(self) -> str:
        """The name of the input column of hashed term counts."""
        return bucket_column(self.width)

    def vectors(self, buckets: pa.StructArray) -> SparseVectors:
        """Apply IDF weights to a batch of hashed term counts."""
        indices = buckets.field("indices")
        counts = buckets.field("values")
        positions = indices.flatten().to_numpy().astype(np.intp)
        weights = counts.flatten().to_numpy() * self.idf[positions]
        return SparseVectors(
            row_numbers(indices), positions, weights, len(buckets), len(self.idf)
        )

    def known_terms(self, buckets: pa.StructArray) -> np.ndarray:
        """Count the terms in each row whose bucket has a non-zero IDF weight."""
        counts = TfIdf(self.idf != 0).vectors(buckets)
        return np.bincount(counts.rows, counts.values, counts.count).astype(np.int32)


@dataclass(frozen=True, eq=False)
class WordVectors:
    """Mean-pooled word embeddings, with out-of-vocabulary terms counted as zero vectors."""

    words: pa.Array
    embeddings: np.ndarray
    # Word-to-index lookup, built lazily once per task.
    _numbers: dict[str, int] = field(default_factory=dict, init=False, repr=False)
    method = WORD2VEC
    column = "terms"

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "WordVectors":
        """Build the featurizer from an Arrow table with ``word`` and ``embedding`` columns."""
        embeddings = table["embedding"].combine_chunks()
        return cls(
            table["word"].combine_chunks(), _to_matrix(embeddings, len(embeddings[0]))
        )

    @property
    def width(self) -> int:
        """The embedding dimension."""
        return self.embeddings.shape[1]

    def _look_up(self, terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's in-vocabulary term count, and those terms' word IDs in row order."""
        if not self._numbers:
            self._numbers.update(zip(self.words.to_pylist(), range(len(self.words))))
        encoded = terms.flatten().dictionary_encode()
        id_lookup = [
            self._numbers.get(term, -1) for term in encoded.dictionary.to_pylist()
        ]
        word_ids = np.array(id_lookup, np.intp)[encoded.indices.to_numpy()]
        in_vocab = word_ids >= 0
        return (
            np.bincount(row_numbers(terms)[in_vocab], minlength=len(terms)),
            word_ids[in_vocab],
        )

    def vectors(self, terms: pa.ListArray) -> DenseVectors:
        """Embed a batch of term lists."""
        counts, word_ids = self._look_up(terms)
        starts = np.cumsum(counts) - counts
        sums = np.zeros((len(terms), self.embeddings.shape[1]))
        for length in np.unique(counts):
            rows = np.flatnonzero(counts == length)
            row_word_ids = word_ids[starts[rows, None] + np.arange(length)]
            sums[rows] = self.embeddings[row_word_ids].sum(axis=1, dtype=np.float64)
        return DenseVectors(
            sums / np.maximum(terms.value_lengths().to_numpy(), 1)[:, None]
        )

    def word_shares(self, terms: pa.ListArray) -> SparseVectors:
        """Return the weight of each word vector in each row's embedding."""
        counts, word_ids = self._look_up(terms)
        rows = np.repeat(np.arange(len(terms)), counts)
        weights = 1 / terms.value_lengths().to_numpy()[rows]
        return SparseVectors(rows, word_ids, weights, len(terms), len(self.words))

    def known_terms(self, terms: pa.ListArray) -> np.ndarray:
        """Count the in-vocabulary terms in each row."""
        return self._look_up(terms)[0].astype(np.int32)


@dataclass(frozen=True, eq=False)
class WordTable:
    """The same features as ``WordVectors`` for a vocabulary that is too large to broadcast.

    The vocabulary remains a DataFrame. A join populates ``column`` with
    ``(features, known_terms)``.
    """

    column: str
    width: int
    words: DataFrame | None = field(default=None, repr=False)
    method = WORD2VEC

    @classmethod
    def of(cls, words_df: DataFrame, width: int) -> "WordTable":
        """Wrap a DataFrame of ``word`` and ``embedding``, generating a unique input column name."""
        return cls(f"embedded_{uuid.uuid4().hex}", width, words_df)

    def __reduce__(self):
        """Exclude the DataFrame when the featurizer is pickled for a task."""
        return type(self), (self.column, self.width)

    def vectors(self, batch: pa.StructArray) -> DenseVectors:
        """Convert a batch of joined embeddings to dense vectors."""
        return DenseVectors(_to_matrix(batch.field("features"), self.width))

    def known_terms(self, batch: pa.StructArray) -> np.ndarray:
        """Count the in-vocabulary terms in each row."""
        return batch.field("known_terms").to_numpy()


@dataclass(frozen=True, eq=False)
class PrecomputedVectors:
    """Precomputed fixed-width vectors read from a column."""

    column: str
    width: int
    method = None

    def vectors(self, batch: pa.ListArray) -> DenseVectors:
        """Convert a batch of Arrow lists to dense vectors."""
        return DenseVectors(
            _to_matrix(batch, self.width).astype(np.float64, copy=False)
        )


Featurizer = TfIdf | WordVectors | WordTable | PrecomputedVectors
