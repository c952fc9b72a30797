"""Train word vectors, compute row embeddings, and find each word's nearest neighbours."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from stockpot.errors import EmptyVocabularyError
from stockpot.models.featurizers import (
    MAX_BROADCAST_VALUES,
    MIN_ROW_FREQUENCY,
    WORD2VEC,
    Featurizer,
    PrecomputedVectors,
    WordTable,
    WordVectors,
)
from stockpot.operators.skip_gram import SkipGram, train_skip_gram
from stockpot.operators.vocabulary import (
    estimate_frequent_terms,
    compute_term_doc_frequencies,
)
from stockpot.runtime.execution import broadcast_if_small
from stockpot.runtime.storage import materialize

_WORDS_PER_BLOCK = 32_768
_WORDS_PER_PRODUCT = 256


def fit_word_table(
    df: DataFrame,
    min_doc_freq: int = MIN_ROW_FREQUENCY,
    settings: SkipGram = SkipGram(),
) -> DataFrame:
    """Train a vector for each ``word`` in at least ``min_doc_freq`` rows.

    The result includes each word's ``recipe_count``. ``df`` is read twice.
    """
    vocab_df = materialize(
        compute_term_doc_frequencies(df, min_doc_freq).withColumnRenamed("term", "word")
    )
    total_occurrences = vocab_df.agg(F.sum("recipe_count")).first()[0] or 0
    return train_skip_gram(df, vocab_df, total_occurrences, settings)


def fit_word_vectors(
    df: DataFrame,
    min_doc_freq: int = MIN_ROW_FREQUENCY,
    settings: SkipGram = SkipGram(),
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> WordVectors | WordTable:
    """Fit a word2vec featurizer. Its size only determines whether it is broadcast or joined."""
    vectors_df = fit_word_table(df, min_doc_freq, settings).select("word", "embedding")
    vocab_size = vectors_df.count()
    if vocab_size == 0:
        raise EmptyVocabularyError(f"No term occurs in {min_doc_freq} rows")
    if vocab_size * settings.width > max_broadcast_values:
        return WordTable.of(vectors_df, settings.width)
    return WordVectors.from_arrow(vectors_df.toArrow())


def precompute_embeddings(
    df: DataFrame, featurizer: Featurizer, output_col: str = "embedding"
) -> tuple[DataFrame, Featurizer]:
    """Return ``df`` with embeddings in ``output_col``, and a featurizer that reads that column.

    Once the result is cached, later passes neither recompute embeddings nor send the vocabulary
    to tasks. Other feature types are cheap to compute, so their inputs are returned unchanged.
    """
    if featurizer.method != WORD2VEC:
        return df, featurizer
    precomputed = PrecomputedVectors(output_col, featurizer.width)
    if isinstance(featurizer, WordTable):
        joined_df = (
            df if featurizer.column in df.columns else join_embeddings(df, featurizer)
        )
        return (
            joined_df.withColumn(output_col, col(featurizer.column)["features"]),
            precomputed,
        )

    @arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (featurizer.vectors(terms).to_arrow() for terms in batches)

    return df.withColumn(output_col, embed("terms")), precomputed


def precompute_joined_embeddings(
    df: DataFrame, featurizer: Featurizer
) -> tuple[DataFrame, Featurizer]:
    """Precompute embeddings only if they require a join, as terms are much smaller to cache."""
    if isinstance(featurizer, WordTable):
        return precompute_embeddings(df, featurizer)
    return df, featurizer


def join_embeddings(df: DataFrame, vectors: WordTable) -> DataFrame:
    """Add the embedding column that a ``WordTable`` reads, without broadcasting its vocabulary.

    The hot keys, at most about a thousand terms, use a broadcast join. This avoids skew in the
    shuffle join of the remaining terms.
    """
    keyed_df = materialize(df.withColumn("row_key", monotonically_increasing_id()))
    terms = keyed_df.select("row_key", explode("terms").alias("word"))
    hot_keys = broadcast(
        materialize(estimate_frequent_terms(keyed_df).selectExpr("term AS word"))
    )
    hot_df = terms.join(
        broadcast(vectors.words.join(hot_keys, "word", "left_semi")), "word"
    )
    long_tail_df = terms.join(hot_keys, "word", "left_anti").join(vectors.words, "word")
    embeddings_by_row = (
        hot_df.unionByName(long_tail_df)
        .groupBy("row_key")
        .agg(
            expr(
                "sort_array(collect_list(struct(word, embedding))).embedding AS embeddings"
            )
        )
    )
    embedding_struct = expr(f"""struct(
        aggregate(
            coalesce(embeddings, array()),
            array_repeat(0D, {vectors.width}),
            (sums, embedding) -> zip_with(sums, embedding, (a, b) -> a + b),
            sums -> transform(sums, total -> total / greatest(size(terms), 1))
        ) AS features,
        coalesce(array_size(embeddings), 0) AS known_terms
    )""")
    joined_df = keyed_df.join(embeddings_by_row, "row_key", "left")
    return joined_df.select(*df.columns, embedding_struct.alias(vectors.column))


def _top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``count`` finite scores, without a full sort.

    Ties are broken by the lowest column index.
    """
    kth = max(scores.shape[1] - count, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    above = scores > threshold
    tied = scores == threshold
    max_ties = count - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        (above | (tied & (tied.cumsum(axis=1) <= max_ties))) & np.isfinite(scores)
    )


class _TopKAccumulator:
    """Running top-k rows for each column of a similarity matrix computed in row batches."""

    def __init__(self, num_columns: int, count: int) -> None:
        self.rows = np.zeros((num_columns, count), np.intp)
        self.similarity = np.full((num_columns, count), -np.inf)

    def offer(self, rows: np.ndarray, similarity: np.ndarray) -> None:
        """Merge a batch, updating only the columns it improves. Ties keep the earlier rows."""
        cols = np.flatnonzero(
            similarity.max(axis=0).round(6) > self.similarity[:, -1].round(6)
        )
        scores = np.hstack([self.similarity[cols], similarity[:, cols].T])
        row_idx = np.hstack(
            [self.rows[cols], np.broadcast_to(rows, (len(cols), len(rows)))]
        )
        top_k = np.argsort(-scores.round(6), axis=1, kind="stable")[
            :, : self.rows.shape[1]
        ]
        self.similarity[cols] = np.take_along_axis(scores, top_k, axis=1)
        self.rows[cols] = np.take_along_axis(row_idx, top_k, axis=1)


def _nearest_in_tile(tile: pa.Table, count: int) -> pa.Table:
    """Multiply two word blocks once and return each word's top neighbours in the other block."""
    tile = tile.sort_by("word")
    words = tile["word"].combine_chunks()
    matrix = np.stack(tile["embedding"].to_numpy()).astype(np.float64)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    block_ids = tile["tile"][0].as_py()
    left_idx, right_idx = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in block_ids
    )
    candidates = normalized[right_idx].T
    top_k = _TopKAccumulator(len(right_idx), count)
    pairs = []
    for start in range(0, len(left_idx) if len(right_idx) else 0, _WORDS_PER_PRODUCT):
        query_idx = left_idx[start : start + _WORDS_PER_PRODUCT]
        similarity = normalized[query_idx] @ candidates
        rounded = np.where(
            query_idx[:, None] == right_idx, -np.inf, similarity.round(6)
        )
        rows, columns = _top_k_per_row(rounded, count)
        pairs.append((query_idx[rows], right_idx[columns], similarity[rows, columns]))
        if block_ids[0] != block_ids[1]:
            top_k.offer(query_idx, similarity)
    finite = np.isfinite(top_k.similarity)
    pairs.append(
        (right_idx[np.nonzero(finite)[0]], top_k.rows[finite], top_k.similarity[finite])
    )
    query_idx, right_idx, similarity = map(np.concatenate, zip(*pairs))
    return pa.table(
        {
            "model_name": tile["model_name"].take(query_idx),
            "word": words.take(query_idx),
            "neighbour": words.take(right_idx),
            "similarity": similarity,
            "rounded": similarity.round(6),
        }
    )


def find_nearest_words(
    words: DataFrame, count: int = 5, words_per_block: int = _WORDS_PER_BLOCK
) -> DataFrame:
    """Find each word's exact ``count`` nearest neighbours within its model by cosine similarity.

    Each vocabulary is hashed into blocks of bounded size. One task processes each unordered pair
    of blocks and emits only each word's top candidates, which avoids a full cross join of words.
    Similarities that are equal to six decimal places are ordered alphabetically by neighbour.
    """
    nonzero_vectors = words.filter("exists(embedding, x -> x != 0)")
    block_counts = nonzero_vectors.groupBy("model_name").agg(
        ceil(F.count("*") / words_per_block).alias("blocks")
    )
    candidates = (
        nonzero_vectors.join(broadcast_if_small(block_counts), "model_name")
        .withColumn("block", pmod(xxhash64("word"), "blocks"))
        .selectExpr("* EXCEPT (blocks)", "explode(sequence(0, blocks - 1)) AS opposite")
        .withColumn("tile", sort_array(array("block", "opposite")))
        .groupBy("model_name", "tile")
        .applyInArrow(
            lambda tile: _nearest_in_tile(tile, count),
            "model_name string, word string, neighbour string, similarity double, rounded double",
        )
    )
    by_similarity = Window.partitionBy("word", "model_name").orderBy(
        desc("rounded"), "neighbour"
    )
    return (
        candidates.withColumn("neighbour_rank", row_number().over(by_similarity))
        .filter(col("neighbour_rank") <= count)
        .select("model_name", "word", "neighbour_rank", "neighbour", "similarity")
    )
