"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Texts are read once. Fingerprints are deduplicated before the pair search, so any number of exact
duplicates becomes a single graph node. The joins that assign group ids to their members are
broadcast or salted, so a large group is never concentrated in one task.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, row_number, struct

from stockpot.llm.columns import row_key, text_bytes, tie_breaker, unique_column_name
from stockpot.llm.components import connected_components
from stockpot.llm.hamming import BITS, find_hamming_pairs
from stockpot.llm.relational import skew_join
from stockpot.runtime.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of the ``text`` column as a signed 64-bit integer.

    Words are ASCII-lowercased. Every shingle, including duplicates, is hashed with XXH64, and a bit
    is set if more than half of the hashes set it, so ties give 0. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(text_bytes())


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Each row has ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id)
    and ``is_first``, which flags the row with that id and its duplicates. Null ids sort last, so
    ``component_id`` is null only if all ids in the group are. All texts with no words form one group.
    """
    fingerprinted = materialize(
        documents.select(
            row_key().alias("key"), simhash(shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("key.id").isNull(), "key")
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_pairs(nodes, max_distance, n_segments)
    )
    node_roots = materialize(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = node_roots.groupBy("root").agg(F.min("first").key.alias("first"))
    labels = skew_join(
        node_roots.drop("first"), representatives, "root", "fingerprint"
    ).drop("root")
    return skew_join(fingerprinted, labels, "fingerprint", "key").select(
        "key",
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
        (col("key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id.

    Ties between rows with the same id and text are broken by the remaining columns.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "repeat_no")
    dedup_window = Window.partitionBy(key_col).orderBy(tie_breaker(documents))
    return (
        documents.withColumn(key_col, row_key())
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(
            groups.filter("is_first").select(col("key").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, rank_col)
    )
