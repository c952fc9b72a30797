"""Helpers for code that works on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with at most ``max_bytes`` in ``column``, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_no = (np.cumsum(sizes) - sizes) // max_bytes
        _, starts, lengths = np.unique(slice_no, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Give the start of each of consecutive runs, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case A to Z and split at ASCII white space; give all words and each text's count."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    words = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
    # A blank text splits into one empty string.
    filled = pc.binary_length(words).to_numpy() > 0
    if filled.all():
        return words, counts
    return words.filter(filled), counts * filled[lengths_to_offsets(counts)[:-1]]
