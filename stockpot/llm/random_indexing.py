"""Random-indexing word vectors (Kanerva et al., 2000) and per-document pooling.

Each word has a sparse random *index vector* derived from its hash. Its *context vector* is the sum
of its neighbours' index vectors across the corpus, so words in similar contexts get similar
vectors. Words are hashed into a fixed-size table, so none is out of vocabulary and the table can be
broadcast at any vocabulary size. Case and punctuation are preserved because they help detect junk.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockpot.llm.batches import slice_batches_by_bytes
from stockpot.llm.columns import text_bytes

MAX_TABLE_VALUES = 1 << 24
_BLOCKS = 1024
_SLICE_BYTES = 2 << 20
_POOLED_WORDS = 1 << 14
_POOLED_MOMENTS = 3


@dataclass(frozen=True)
class RandomIndexing:
    """Table shape, context window radius (``reach``) and entries per index vector (``signs``)."""

    rows: int = 1 << 15
    width: int = 64
    reach: int = 2
    signs: int = 4

    def __post_init__(self) -> None:
        if self.rows % _BLOCKS or not 0 < self.rows * self.width <= MAX_TABLE_VALUES:
            raise ValueError(
                f"Need rows in blocks of {_BLOCKS}, up to {MAX_TABLE_VALUES} values"
            )


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word of a text to 32 bits."""
    return np.fromiter(map(zlib.crc32, text.split()), np.uint32)


def index_entries(
    hashes: np.ndarray, config: RandomIndexing
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (column index per word, sign) for each entry of the sparse index vectors."""
    multipliers = np.random.default_rng(0).integers(
        1 << 32, size=config.signs, dtype=np.uint32
    )
    for i, multiplier in enumerate(multipliers | 1):
        yield (hashes * multiplier >> 16) % config.width, -1 if i % 2 else 1


def _add_contexts(sums: np.ndarray, texts: pa.Array, config: RandomIndexing) -> None:
    """Add the index vectors of each word's neighbours in the same text to its row of ``sums``."""
    hashes_per_text = [word_hashes(text.as_py()) for text in texts]
    hashes = np.concatenate(hashes_per_text)
    text_indices = np.repeat(
        np.arange(len(texts)), [len(part) for part in hashes_per_text]
    )
    row_starts = (hashes % config.rows * config.width).astype(np.intp)
    for columns, sign in index_entries(hashes, config):
        for offset in range(1, config.reach + 1):
            increments = sign * (text_indices[offset:] == text_indices[:-offset])
            np.add.at(sums, row_starts[offset:] + columns[:-offset], increments)
            np.add.at(sums, row_starts[:-offset] + columns[offset:], increments)


def context_sums(documents: DataFrame, config: RandomIndexing) -> np.ndarray:
    """Sum the context vectors over all texts. Integer sums make the result order-independent.

    Each task builds a partial table, and the partial tables are then summed by block.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(config.rows * config.width, np.int64)
        for batch in slice_batches_by_bytes(batches, "text", _SLICE_BYTES):
            _add_contexts(sums, batch["text"], config)
        blocks = sums.reshape(_BLOCKS, -1)
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        packed = pa.array(
            [_pack(blocks[block_id]) for block_id in nonzero_ids], pa.binary()
        )
        yield pa.record_batch({"block": nonzero_ids, "sums": packed})

    def merge_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(_unpack(part) for batch in batches for part in batch["sums"])
        yield pa.record_batch({"block": [key[0].as_py()], "sums": [_pack(total)]})

    schema = "block bigint, sums binary"
    partial = documents.select(text_bytes().alias("text")).mapInArrow(
        sum_partition, schema
    )
    totals = partial.groupBy("block").applyInArrow(merge_block, schema).toArrow()
    table = np.zeros((config.rows, config.width), np.int64)
    for block_id, part in zip(totals["block"].to_pylist(), totals["sums"]):
        table.reshape(_BLOCKS, -1)[block_id] = _unpack(part)
    return table


def _pack(sums: np.ndarray) -> bytes:
    return zlib.compress(sums.tobytes(), 1)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed.as_py()), np.int64)


def fit_word_vectors(documents: DataFrame, config: RandomIndexing) -> np.ndarray:
    """Return the L2-normalized context vectors. Rows that no word hashes to remain zero."""
    sums = context_sums(documents, config).astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def pooled_width(vectors: np.ndarray) -> int:
    """Return the output dimension of ``pool_word_vectors``."""
    return _POOLED_MOMENTS * vectors.shape[1]


def pool_word_vectors(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Pool a text's word vectors into one feature vector, or return zeros if it has no words.

    The result concatenates the per-dimension mean, mean square, and mean squared difference
    between consecutive words. The last of these is small for repetitive text.
    """
    rows = word_hashes(text) % len(vectors)
    total, sum_sq, sum_sq_diff = np.zeros((_POOLED_MOMENTS, vectors.shape[1]))
    for start in range(0, len(rows), _POOLED_WORDS):
        chunk_with_overlap = vectors.take(
            rows[start : start + _POOLED_WORDS + 1], axis=0
        )
        chunk = chunk_with_overlap[:_POOLED_WORDS]
        diffs = np.diff(chunk_with_overlap, axis=0)
        total += chunk.sum(axis=0)
        sum_sq += np.einsum("wd,wd->d", chunk, chunk)
        sum_sq_diff += np.einsum("wd,wd->d", diffs, diffs)
    n_words = max(len(rows), 1)
    n_diffs = max(len(rows) - 1, 1)
    return np.concatenate([total / n_words, sum_sq / n_words, sum_sq_diff / n_diffs])
