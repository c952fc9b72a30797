"""A word unigram model with add-one smoothing, used as a baseline for the attention model.

A text is tokenized into its ASCII-lowercased words, followed by one end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    zeroifnull,
)

from stockpot.llm.batches import slice_batches_by_bytes, split_lowercase_words
from stockpot.llm.columns import text_or_empty
from stockpot.runtime.storage import materialize

MAX_COMMON_WORDS = 1 << 19
MAX_COMMON_WORD_BYTES = 48
_SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class Unigrams:
    """A corpus's ``count`` per ``word``, its text and word totals, and vocabulary size (``kinds``).

    ``common`` is a size-bounded, driver-side copy of the counts of the most frequent words.
    """

    counts: DataFrame
    common: pa.Table
    texts: int
    words: int
    kinds: int


def count_words(
    documents: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> Unigrams:
    """Count all words, pre-aggregating within each task so frequent words do not become hot keys.

    Common words are later broadcast for map-side lookup, and all others are joined to the counts.
    ``max_common_words`` therefore affects the query plan but never the result.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", _SLICE_BYTES):
            batch_counts = pc.value_counts(split_lowercase_words(batch["text"])[0])
            yield pa.record_batch(batch_counts.flatten(), names=["word", "count"])

    texts = documents.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "word string, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # Find the common-word count threshold from a histogram of at most 512 buckets to avoid a sort.
    buckets = (
        counts.groupBy(floor(8 * log2("count")))
        .agg(
            F.min("count").alias("least"),
            count("*").alias("kinds"),
            F.sum("count").alias("n"),
        )
        .collect()
    )
    n_distinct, threshold = 0, math.inf
    for bucket in sorted(buckets, key=lambda bucket: -bucket.least):
        n_distinct += bucket.kinds
        if n_distinct <= max_common_words:
            threshold = bucket.least
    is_common = (col("count") >= threshold) & (
        octet_length("word") <= MAX_COMMON_WORD_BYTES
    )
    common_counts = (
        counts.filter(is_common).toArrow().sort_by([("count", "descending")])
    )
    return Unigrams(
        counts,
        common_counts,
        documents.count(),
        sum(bucket.n for bucket in buckets),
        n_distinct,
    )


def with_unigram_scores(
    df: DataFrame, encoded: DataFrame, model: Unigrams
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to rows of ``encoded``.

    The score sums log10((c + 1) / (N + V + 1)) over the text's tokens, where c is the token's count,
    N the number of training tokens and V the vocabulary size. An empty text has only the end token.
    """
    rare_word_stats = (
        encoded.select("row_no", explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_no")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_gain"),
        )
    )
    has_end_token = int(model.texts > 0)
    train_tokens = model.words + model.texts
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("common_gain") + zeroifnull("rare_gain") + math.log10(model.texts + 1)
    )
    return df.join(rare_word_stats, "row_no", "left").withColumns(
        {
            "n_tokens": n_tokens,
            "n_known": col("n_common") + zeroifnull("n_rare") + has_end_token,
            "train_tokens": lit(train_tokens).cast("bigint"),
            "base_score": log_count_sum
            - n_tokens * math.log10(train_tokens + model.kinds + has_end_token + 1),
        }
    )
