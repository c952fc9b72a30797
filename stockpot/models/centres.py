"""Flat and hierarchical cluster centres, and the assignment of vectors to clusters."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np

from stockpot.models.vectors import Vectors

Model = TypeVar("Model")

# Models are collected and sent to tasks in groups of at most this many centre values (256 MB).
MAX_GROUP_VALUES = 32_000_000
# A model's centres are serialized as a single payload, which is limited to 2 GB.
MAX_MODEL_VALUES = 250_000_000
# Distances within this tolerance, relative to the squared norms, may be reordered by rounding.
_TIE_TOLERANCE = 1e-12


def group_models_by_size(
    models: Iterable[Model], size_fn: Callable[[Model], int]
) -> list[list[Model]]:
    """Split models into one or more size-limited groups. An oversized model gets its own group."""
    groups, budget = [[]], MAX_GROUP_VALUES
    for model in models:
        if groups[-1] and size_fn(model) > budget:
            groups.append([])
            budget = MAX_GROUP_VALUES
        groups[-1].append(model)
        budget -= size_fn(model)
    return groups


class Node(NamedTuple):
    """A single centre. Root nodes have a ``parent_no`` of None, and leaf nodes are clusters."""

    node_no: int
    parent_no: int | None
    centre: Sequence[float]


class Centres:
    """The nodes of one model. A *slot* is a node's index when they are sorted by ``node_no``.

    k-means has only root nodes; bisecting k-means has a binary tree. Distance ties are broken
    by the lowest node number.
    """

    def __init__(self, nodes: Iterable[Node]):
        sorted_nodes = sorted(nodes, key=lambda node: node.node_no)
        self.numbers = np.array([node.node_no for node in sorted_nodes], dtype=np.int64)
        self.parents = [node.parent_no for node in sorted_nodes]
        self.matrix = np.array([node.centre for node in sorted_nodes], dtype=np.float64)
        self._squared_norms = np.array(
            [math.fsum(row[row != 0] ** 2) for row in self.matrix]
        )
        child_slots = defaultdict(list)
        for slot, parent_no in enumerate(self.parents):
            child_slots[parent_no].append(slot)
        self._slots_below = {
            parent: np.array(slots) for parent, slots in child_slots.items()
        }
        self.leaves = np.flatnonzero(
            [node.node_no not in child_slots for node in sorted_nodes]
        )

    def __getstate__(self) -> dict:
        """Serialize only non-zero values for tasks, since hashed features are mostly zeros."""
        mask = self.matrix != 0
        return vars(self) | {
            "matrix": (mask.shape, np.packbits(mask), self.matrix[mask])
        }

    def __setstate__(self, state: dict) -> None:
        shape, packed_mask, values = state["matrix"]
        matrix = np.zeros(shape)
        matrix.ravel()[np.unpackbits(packed_mask, count=matrix.size).view(bool)] = (
            values
        )
        vars(self).update(state, matrix=matrix)

    @classmethod
    def flat(cls, centres: Iterable[Sequence[float]]) -> "Centres":
        """Build a flat set of centres as root nodes numbered from 0."""
        return cls(
            Node(node_no, None, centre) for node_no, centre in enumerate(centres)
        )

    @property
    def is_tree(self) -> bool:
        """Whether any node has a parent."""
        return any(parent_no is not None for parent_no in self.parents)

    def nodes(self) -> list[Node]:
        """List the nodes in slot order."""
        return list(map(Node, self.numbers.tolist(), self.parents, self.matrix))

    def moved_to(self, matrix: np.ndarray) -> "Centres":
        """Return a copy with the same node structure and the centres given by ``matrix``."""
        return Centres(map(Node, self.numbers.tolist(), self.parents, matrix))

    def paths(self) -> dict[int, str]:
        """Return each node's path from the root, encoded as one child-index digit per level."""
        paths = {int(self.numbers[slot]): "" for slot in self._slots_below[None]}
        queue = list(paths)
        for parent_no in queue:
            for child_index, slot in enumerate(self._slots_below.get(parent_no, ())):
                queue.append(int(self.numbers[slot]))
                paths[queue[-1]] = f"{paths[parent_no]}{child_index}"
        return paths

    def squared_distances(self, vectors: Vectors) -> np.ndarray:
        """Return the squared Euclidean distance from each vector to each node."""
        norm_sums = vectors.squared_norms()[:, None] + self._squared_norms
        return np.maximum(norm_sums - 2 * vectors.dot(self.matrix), 0)

    def descend(self, distances: np.ndarray) -> np.ndarray:
        """Return each row's leaf slot, following the nearest node at every level of the tree."""
        leaf_slots = np.zeros(len(distances), dtype=np.intp)
        stack = [(np.arange(len(distances)), self._slots_below[None])]
        while stack:
            rows, candidates = stack.pop()
            nearest = candidates[distances[np.ix_(rows, candidates)].argmin(axis=1)]
            leaf_slots[rows] = nearest
            for slot in candidates:
                children = self._slots_below.get(int(self.numbers[slot]))
                if children is not None:
                    stack.append((rows[nearest == slot], children))
        return leaf_slots

    def assign(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot of each vector's cluster and its squared distance to that centre."""
        distances = self.squared_distances(vectors)
        slots = self.descend(distances)
        return slots, distances[np.arange(len(slots)), slots]

    def clear_slots(self, vectors: Vectors) -> np.ndarray | None:
        """Return the same slots as ``assign``, or None if rounding error could change any."""
        tolerance = _TIE_TOLERANCE * (
            vectors.squared_norms() + self._squared_norms.max()
        )
        splits = {
            node: slots for node, slots in self._slots_below.items() if node is not None
        }
        if len(self._slots_below[None]) == 1 and set(map(len, splits.values())) == {2}:
            return self._clear_turns(vectors, splits, tolerance)
        distances = self.squared_distances(vectors)
        for siblings in self._slots_below.values():
            subset = distances.T[siblings]
            if np.count_nonzero(subset <= subset.min(axis=0) + tolerance) != len(
                distances
            ):
                return None
        return self.descend(distances)

    def _clear_turns(
        self, vectors: Vectors, splits: Mapping[int, np.ndarray], tolerance: np.ndarray
    ) -> np.ndarray | None:
        """Traverse a binary tree with one dot product per split instead of a distance per node."""
        split_by_slot = np.full(len(self.numbers), -1)
        split_by_slot[np.searchsorted(self.numbers, list(splits))] = range(len(splits))
        left, right = np.array(list(splits.values())).T
        scores = vectors.dot(2 * (self.matrix[right] - self.matrix[left]))
        thresholds = self._squared_norms[right] - self._squared_norms[left]
        slots = np.repeat(self._slots_below[None], len(scores))
        rows = np.arange(len(scores))
        while len(rows):
            split_ids = split_by_slot[slots[rows]]
            margins = scores[rows, split_ids] - thresholds[split_ids]
            if not (np.abs(margins) > tolerance[rows]).all():
                return None
            slots[rows] = nearest = np.where(
                margins > 0, right[split_ids], left[split_ids]
            )
            rows = rows[split_by_slot[nearest] >= 0]
        return slots
