"""Encode texts as subword ids from a public byte-level BPE vocabulary."""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from stockpot.errors import ConfigurationError
from stockpot.llm.batches import (
    slice_batches_by_bytes,
    split_lowercase_words,
    lengths_to_offsets,
)
from stockpot.llm.vocabularies import read_vocabulary
from stockpot.runtime.storage import materialize

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
ID_TYPE = np.dtype("<u2")
# BPE runs on each word separately, with a leading space. Very long words are split into chunks.
_PIECE = r" ?[^ ]{1,64}"
_SLICE_BYTES = 16 << 20
_ENCODED_FIELDS = "subwords binary, n_words long, n_common long, common_gain double, rare_words array<string>"


def read_subwords(path: str = DEFAULT_RANKS) -> list[bytes]:
    """Read a tiktoken rank file and return its subwords, ordered by id."""
    lines = map(bytes.split, read_vocabulary(path).splitlines())
    subwords = [
        base64.b64decode(text)
        for text, _ in sorted(lines, key=lambda line: int(line[1]))
    ]
    if len(subwords) >= np.iinfo(ID_TYPE).max:
        raise ConfigurationError(f"{path} has too many subwords for 16-bit ids")
    return subwords


class SubwordEncoder:
    """Encodes individual words as subword ids."""

    def __init__(self, subwords: list[bytes]) -> None:
        ranks = {subword: rank for rank, subword in enumerate(subwords)}
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_PIECE, mergeable_ranks=ranks, special_tokens={}
        )
        self._opens_word = np.array([subword.startswith(b" ") for subword in subwords])

    def spell(self, words: pa.Array) -> pa.Array:
        """Encode all words in one call and return each word's ids packed into a binary value."""
        joined = b" ".join(
            [b"", *words.cast(pa.binary()).to_numpy(zero_copy_only=False)]
        )
        ids = self._encoding.encode_to_numpy(
            joined.decode(errors="replace"), disallowed_special=()
        )
        offsets = (
            np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(ids.astype(ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _encode(
    texts: pa.Array, common_words: pa.RecordBatch, encoder: SubwordEncoder
) -> list:
    """Look up common words, encode the rest, and return the ``_ENCODED_FIELDS`` columns."""
    words, n_words = split_lowercase_words(texts)
    word_indices = (
        pc.index_in(words, common_words["word"]).fill_null(-1).to_numpy().copy()
    )
    is_rare = word_indices < 0
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    log_counts = np.append(common_words["gain"].to_numpy(), 0.0)[word_indices]
    rare_words = words.filter(is_rare)
    n_rare = np.bincount(text_indices[is_rare], minlength=len(texts))

    distinct = rare_words.dictionary_encode()
    word_indices[is_rare] = len(common_words) + distinct.indices.to_numpy()
    packed_ids = pa.concat_arrays(
        [common_words["ids"], encoder.spell(distinct.dictionary)]
    ).take(word_indices)
    return [
        pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(n_words), packed_ids), b""
        ),
        n_words,
        n_words - n_rare,
        np.bincount(text_indices, log_counts, len(texts)).astype(np.float64),
        pa.ListArray.from_arrays(lengths_to_offsets(n_rare), rare_words),
    ]


def encode_texts(
    df: DataFrame, subwords: list[bytes], common_counts: pa.Table
) -> DataFrame:
    """Encode non-null ``text`` in one pass and materialize both models' inputs with a ``row_no``.

    The ``subwords`` column holds the packed ids of the ASCII-lowercased, space-prefixed words.
    ``n_common`` of the ``n_words`` are in ``common_counts``, and ``common_gain`` is their sum of
    log10(count + 1). The rest are listed in ``rare_words``. Common words are encoded only once.
    """
    words = common_counts["word"].combine_chunks()
    log_counts = np.log10(common_counts["count"].to_numpy() + 1.0)
    lookup = pa.record_batch(
        {
            "word": words,
            "gain": log_counts,
            "ids": SubwordEncoder(subwords).spell(words),
        }
    )
    vocabulary_broadcast = df.sparkSession.sparkContext.broadcast((subwords, lookup))
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(_ENCODED_FIELDS)])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches_by_bytes(batches, "text", _SLICE_BYTES):
            vocabulary, common_words = vocabulary_broadcast.value
            encoder = encoder or SubwordEncoder(vocabulary)
            encoded = _encode(batch["text"], common_words, encoder)
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *encoded], schema.names
            )

    numbered = df.mapInArrow(encode_partition, schema).withColumn(
        "row_no", monotonically_increasing_id()
    )
    return materialize(numbered)


def unpack(packed: pa.Array, padding: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ``subwords`` ids, with ``padding`` around each row, and per-row id counts."""
    lengths = pc.binary_length(packed).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    return (
        np.frombuffer(padding.join([b"", *packed.to_pylist(), b""]), ID_TYPE),
        lengths,
    )
