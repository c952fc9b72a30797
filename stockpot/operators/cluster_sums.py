"""Compute per-cluster sufficient statistics for means, costs and silhouettes in one pass.

Each task computes partial sums, which Spark merges element-wise, so a large cluster does not become
a hot key. The collected result scales with the size of the centres, not the number of rows.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from stockpot.models.blocks import Block, EmbeddingBlock, from_bytes, to_block, to_bytes
from stockpot.models.centres import Centres
from stockpot.models.featurizers import Featurizer, PrecomputedVectors
from stockpot.models.model import ClusterModel
from stockpot.models.vectors import Vectors
from stockpot.operators.labelling import (
    iter_bounded_batches,
    select_feature_inputs,
    split_model_groups,
    select_model_inputs,
    max_rows_per_batch,
)
from stockpot.runtime.execution import cached

# Within either limit (tasks or total cells), merge partial sums on the driver to avoid a shuffle.
_MAX_LOCAL_MERGE_TASKS = 16
_MAX_LOCAL_MERGE_CELLS = 1_000_000
_ROWS_PER_BLOCK = 20_000
_INPUT_BYTES_PER_BLOCK = 8 << 20

# Takes a task's record batches and the models, and yields each model's vectors per block of rows.
_Reader = Callable[
    [Iterator[pa.RecordBatch], Sequence[ClusterModel]],
    Iterator[Iterable[Vectors | Block]],
]


@dataclass(frozen=True)
class ClusterSums:
    """Row count, sum of squared norms and vector sum for each slot of a model's centres."""

    counts: np.ndarray
    squared_norms: np.ndarray
    vectors: np.ndarray

    @property
    def filled(self) -> np.ndarray:
        """The slots of the non-empty clusters."""
        return np.flatnonzero(self.counts)

    def means(self) -> np.ndarray:
        """Return each slot's mean vector, which is zero if it has no rows."""
        return self.vectors / np.maximum(self.counts, 1)[:, None]

    def costs(self) -> np.ndarray:
        """Return each slot's sum of squared distances from its rows to their mean."""
        return np.maximum(
            self.squared_norms - np.einsum("ij,ij->i", self.vectors, self.means()), 0
        )

    def sizes(self, centres: Centres) -> dict[int, int]:
        """Map each non-empty cluster to its row count, largest first."""
        slots = sorted(self.filled, key=lambda slot: -self.counts[slot])
        return {int(centres.numbers[slot]): int(self.counts[slot]) for slot in slots}


def _assign_slots(centres: Centres, vectors: Vectors | Block) -> np.ndarray:
    """Assign slots as labelling does. The fast path rounds differently, so near ties fall back."""
    is_embedding_block = isinstance(vectors, EmbeddingBlock)
    if (is_embedding_block or centres.is_tree) and (
        slots := centres.clear_slots(vectors)
    ) is not None:
        return slots
    return centres.assign(vectors.embeddings() if is_embedding_block else vectors)[0]


def _accumulate_sums(
    cells: np.ndarray, centres: Centres, vectors: Vectors | Block
) -> None:
    """Update ``cells`` in place. The layout per slot is count, sum of squared norms, vector sum."""
    slots = _assign_slots(centres, vectors)
    num_slots = len(centres.matrix)
    slot_sums = cells.reshape(num_slots, -1)
    slot_sums[:, 0] += np.bincount(slots, minlength=num_slots)
    slot_sums[:, 1] += np.bincount(slots, vectors.squared_norms(), num_slots)
    vectors.add_to(slot_sums[:, 2:], slots)


def _cells_to_cluster_sums(centres: Centres, cells: np.ndarray) -> ClusterSums:
    slot_sums = cells.reshape(len(centres.matrix), -1)
    return ClusterSums(slot_sums[:, 0], slot_sums[:, 1], slot_sums[:, 2:])


def compute_cluster_sums(
    rows: DataFrame, models: Sequence[ClusterModel], merge_on_driver: bool = False
) -> dict[str, ClusterSums]:
    """Compute cluster sums for all models, with one pass over the rows per model group.

    Set ``merge_on_driver`` to avoid a shuffle when the input is known to have few partitions.
    """
    sums = {}
    for group in split_model_groups(models):
        sums |= _compute_group_sums(
            select_model_inputs(rows, group), group, _featurize_batches, merge_on_driver
        )
    return sums


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], models: Sequence[ClusterModel]
) -> Iterator[Iterable[Vectors]]:
    for batch in iter_bounded_batches(batches, models):
        yield (
            model.featurizer.vectors(batch[model.featurizer.column]) for model in models
        )


def _compute_group_sums(
    inputs: DataFrame,
    models: Sequence[ClusterModel],
    read_vectors: _Reader,
    merge_on_driver: bool,
) -> dict[str, ClusterSums]:
    sizes = [
        len(model.centres.matrix) * (model.featurizer.width + 2) for model in models
    ]
    end_offsets = np.cumsum(sizes, dtype=int)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(sum(sizes))
        for vectors_by_model in read_vectors(batches, models):
            for model, vectors, model_cells in zip(
                models, vectors_by_model, np.split(cells, end_offsets)
            ):
                _accumulate_sums(model_cells, model.centres, vectors)
        nonzero_indexes = np.flatnonzero(cells)
        yield pa.record_batch(
            {"cell": nonzero_indexes, "total": cells[nonzero_indexes]}
        )

    sums = inputs.mapInArrow(compute_partial_sums, "cell bigint, total double")
    if not merge_on_driver:
        sums = sums.groupBy("cell").sum("total")
    cell_indexes, totals = (column.to_numpy() for column in sums.toArrow().columns)
    cells_by_model = np.split(
        np.bincount(cell_indexes, totals, sum(sizes)), end_offsets
    )
    return {
        model.name: _cells_to_cluster_sums(model.centres, cells)
        for model, cells in zip(models, cells_by_model)
    }


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of at most ``rows`` rows, flushing early past the byte limit."""
    buffer, remaining = [], rows
    for part in (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    ):
        if (
            len(part) > remaining
            or sum(batch.nbytes for batch in buffer) > _INPUT_BYTES_PER_BLOCK
        ):
            yield pa.Table.from_batches(buffer)
            buffer, remaining = [], rows
        buffer.append(part)
        remaining -= len(part)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_blocks(
    rows: DataFrame, featurizers: Mapping[str, Featurizer], block_rows: int
) -> DataFrame:
    """Serialize rows into feature blocks, with one binary column per key of ``featurizers``."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, block_rows):
            yield pa.record_batch(
                {
                    column: [
                        to_bytes(
                            to_block(
                                featurizer, table[featurizer.column].combine_chunks()
                            )
                        )
                    ]
                    for column, featurizer in featurizers.items()
                }
            )

    schema = StructType([StructField(column, BinaryType()) for column in featurizers])
    return select_feature_inputs(rows, list(featurizers.values())).mapInArrow(
        serialize_blocks, schema
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], models: Sequence[ClusterModel]
) -> Iterator[Iterable[Block]]:
    for batch in batches:
        for serialized_blocks in zip(
            *[batch[model.featurizer.column] for model in models]
        ):
            yield (from_bytes(block.as_buffer()) for block in serialized_blocks)


@contextmanager
def repeated_sums(
    rows: DataFrame, featurizers: Mapping[str, Featurizer], max_nodes: int
) -> Iterator[Callable[[Mapping[str, Centres]], dict[str, ClusterSums]]]:
    """Cache feature vectors as blocks and yield a function that computes cluster sums over them.

    The function takes centres of up to ``max_nodes`` nodes, keyed by names from ``featurizers``.
    Each pass transfers whole blocks to Python and ships only the centres to the tasks.
    """
    columns = {name: f"block_{index}" for index, name in enumerate(featurizers)}
    block_rows = min(max_rows_per_batch(max_nodes), _ROWS_PER_BLOCK)
    featurizers_by_column = dict(zip(columns.values(), featurizers.values()))
    with cached(_pack_blocks(rows, featurizers_by_column, block_rows)) as blocks:
        num_tasks = blocks.rdd.getNumPartitions()

        def compute_sums(centres: Mapping[str, Centres]) -> dict[str, ClusterSums]:
            models = [
                ClusterModel(
                    name,
                    PrecomputedVectors(columns[name], featurizers[name].width),
                    model_centres,
                )
                for name, model_centres in centres.items()
            ]
            sums = {}
            for group in split_model_groups(models):
                num_cells = num_tasks * sum(
                    model.centres.matrix.size for model in group
                )
                merge_on_driver = (
                    num_tasks <= _MAX_LOCAL_MERGE_TASKS
                    or num_cells <= _MAX_LOCAL_MERGE_CELLS
                )
                sums |= _compute_group_sums(
                    select_model_inputs(blocks, group),
                    group,
                    _unpack_blocks,
                    merge_on_driver,
                )
            return sums

        yield compute_sums
