"""Dense and sparse feature vectors for one Arrow batch, with the arithmetic used inside tasks.

Each row is summed in a fixed order, so equal vectors produce bit-identical results regardless of
which batch they are in.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def list_array(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one Arrow list per row. The values must be sorted by row."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def row_numbers(lists: pa.ListArray) -> np.ndarray:
    """Return the source row index of each value in ``lists.flatten()``."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


@dataclass(frozen=True)
class DenseVectors:
    """Dense vectors stored as the rows of a matrix."""

    matrix: np.ndarray

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.matrix.shape[1]

    def squared_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        return np.einsum("ij,ij->i", self.matrix, self.matrix)

    def dot(self, others: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each row of ``others``."""
        return np.einsum("ij,kj->ik", self.matrix, others)

    def add_to(self, sums: np.ndarray, group_ids: np.ndarray) -> None:
        """Add each vector to its group's row of ``sums``."""
        for group_id in np.unique(group_ids):
            sums[group_id] += self.matrix[group_ids == group_id].sum(axis=0)

    def nonzero(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, column indices and values of all non-zero entries."""
        rows, positions = np.nonzero(self.matrix)
        return rows, positions, self.matrix[rows, positions]

    def to_arrow(self) -> pa.ListArray:
        """Return one list of doubles per vector."""
        n_rows, width = self.matrix.shape
        offsets = np.arange(n_rows + 1, dtype=np.int32) * width
        return pa.ListArray.from_arrays(offsets, self.matrix.ravel())


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    count: int
    width: int

    def _sum_per_row(self, entries: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entries, self.count).astype(
            np.float64, copy=False
        )

    def squared_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        return self._sum_per_row(self.values**2)

    def dot(self, others: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each row of ``others``."""
        products = [
            self._sum_per_row(self.values * other[self.positions]) for other in others
        ]
        return np.stack(products, axis=1)

    def add_to(self, sums: np.ndarray, group_ids: np.ndarray) -> None:
        """Add each vector to its group's row of ``sums``."""
        np.add.at(sums, (group_ids[self.rows], self.positions), self.values)

    def nonzero(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, column indices and values of all non-zero entries."""
        mask = self.values != 0
        return self.rows[mask], self.positions[mask], self.values[mask]


Vectors = DenseVectors | SparseVectors
