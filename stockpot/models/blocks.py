"""Feature vector blocks, optimized for iterative fits that aggregate the same rows on every pass.

Each row is a weighted sum of a few components (``parts``): hash buckets or word vectors. A block
stores each component once, so a pass multiplies the centres by components rather than rows, and row
embeddings are never stored. Row order is not preserved, but equal rows get bit-identical results.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import get_args

import numpy as np
import pyarrow as pa

from stockpot.models.featurizers import Featurizer, WordVectors
from stockpot.models.vectors import DenseVectors, SparseVectors


@dataclass(frozen=True)
class _Mixtures:
    """Weighted sums of components, stored in jagged diagonal format.

    Rows are sorted by descending component count. Diagonal (strip) n holds the nth component of
    every row that has one.
    """

    norms: np.ndarray
    strip_sizes: np.ndarray
    part_numbers: np.ndarray
    weights: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(
        cls, weights: SparseVectors, norms: np.ndarray, parts: np.ndarray
    ) -> "_Mixtures":
        """Build a block from component weights and squared ``norms``, dropping unused ``parts``."""
        lengths = np.bincount(weights.rows, minlength=weights.count)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        strip_sizes = weights.count - np.cumsum(np.bincount(lengths))
        entries = np.concatenate(
            [starts[:size] + n for n, size in enumerate(strip_sizes)]
        )
        encoded = pa.array(weights.positions[entries]).dictionary_encode()
        used_ids = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.min_scalar_type(len(used_ids)))
        return cls(
            norms[order], strip_sizes, indices, weights.values[entries], parts[used_ids]
        )

    def squared_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        return self.norms

    def _strips(self) -> Iterator[tuple[int, slice]]:
        ends = np.cumsum(self.strip_sizes)
        return (
            (size, slice(end - size, end)) for size, end in zip(self.strip_sizes, ends)
        )

    def _mix(self, part_values: np.ndarray) -> np.ndarray:
        """Return, for each vector, the weighted sum of its components' rows in ``part_values``."""
        sums = np.zeros((len(self.norms), part_values.shape[1]))
        buf = np.empty_like(sums)
        for size, strip in self._strips():
            values = part_values.take(
                self.part_numbers[strip], axis=0, out=buf[:size], mode="clip"
            )
            values *= self.weights[strip, None]
            sums[:size] += values
        return sums

    def _weights_by_group(self, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum the weights by row group and component."""
        group_offsets = group_ids * len(self.parts)
        offsets = np.concatenate([group_offsets[:size] for size in self.strip_sizes])
        totals = np.bincount(
            offsets + self.part_numbers, self.weights, n_groups * len(self.parts)
        )
        return totals.reshape(n_groups, len(self.parts))


class SparseBlock(_Mixtures):
    """A block of sparse vectors whose components are feature indices."""

    def dot(self, others: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each row of ``others``."""
        return self._mix(np.ascontiguousarray(others.T[self.parts]))

    def add_to(self, sums: np.ndarray, group_ids: np.ndarray) -> None:
        """Add each vector to its group's row of ``sums``."""
        sums[:, self.parts] += self._weights_by_group(group_ids, len(sums))


class EmbeddingBlock(_Mixtures):
    """A block of embeddings whose components are word vectors."""

    def dot(self, others: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each row of ``others``."""
        return self._mix(DenseVectors(self.parts.astype(np.float64)).dot(others))

    def add_to(self, sums: np.ndarray, group_ids: np.ndarray) -> None:
        """Add each vector to its group's row of ``sums``."""
        sums += self._weights_by_group(group_ids, len(sums)) @ self.parts.astype(
            np.float64
        )

    def embeddings(self) -> DenseVectors:
        """Materialize dense embeddings with the same floating-point rounding as ``WordVectors``."""
        sums = np.zeros((len(self.norms), self.parts.shape[1]))
        for size, strip in self._strips():
            sums[:size] += self.parts[self.part_numbers[strip]]
        n_nonempty = self.strip_sizes[0]
        sums[:n_nonempty] /= np.rint(1 / self.weights[:n_nonempty, None])
        return DenseVectors(sums)


Block = DenseVectors | SparseBlock | EmbeddingBlock


def to_block(featurizer: Featurizer, column: pa.Array) -> Block:
    """Convert a non-empty batch of a featurizer's input column to a block."""
    vectors = featurizer.vectors(column)
    if isinstance(featurizer, WordVectors):
        weights = featurizer.word_shares(column)
        return EmbeddingBlock.of(
            weights, vectors.squared_norms(), featurizer.embeddings
        )
    if isinstance(vectors, SparseVectors):
        return SparseBlock.of(
            vectors, vectors.squared_norms(), np.arange(vectors.width)
        )
    return vectors


def to_bytes(block: Block) -> bytes:
    """Serialize a block as plain arrays, as the reading task may be unable to import its class."""
    return pickle.dumps((get_args(Block).index(type(block)), vars(block)), protocol=5)


def from_bytes(payload: bytes | pa.Buffer) -> Block:
    """Deserialize a block written by ``to_bytes``."""
    type_index, arrays = pickle.loads(payload)
    return get_args(Block)[type_index](**arrays)
