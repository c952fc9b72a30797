"""Detect benchmark text in training documents and remove the matching spans or documents.

The hashes of the benchmark's normalized word n-grams are broadcast and joined to every sliding
window of every document in a single scan. Only windows with a matching hash leave their task; they
are then verified against the n-gram text to rule out hash collisions.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stockpot.functions.columns import with_pushdown_barrier, let
from stockpot.llm.columns import lower_ascii, row_key, text_or_empty, unique_column_name
from stockpot.llm.relational import skew_join, broadcast_if_small
from stockpot.runtime.storage import materialize

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
MAX_BROADCAST_HASHES = 4_000_000

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _normalized_words() -> Column:
    return regexp_extract_all(
        lower_ascii(text_or_empty()), lit(f"[^{_SEPARATORS}]+"), 0
    )


def _hash_windows(df: DataFrame, lengths: Column) -> DataFrame:
    """Explode ``words`` into one row per ``length`` and ``start``, with the window's ``digest``.

    Each word is hashed once. A text shorter than the window still gets one row, starting at 1.
    """
    last_start = greatest(size("words") - col("length") + 1, lit(1))
    return (
        df.withColumn(
            "hashes", with_pushdown_barrier(transform("words", lambda w: xxhash64(w)))
        )
        .withColumn("length", explode(lengths))
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .withColumn("digest", xxhash64(F.slice("hashes", "start", "length")))
    )


def _window_text() -> Column:
    return array_join(F.slice("words", "start", "length"), " ")


def benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct benchmark ``ngram`` with its ``length``, ``digest`` and ``items``.

    An item shorter than ``window_words`` produces one n-gram; an item with no words produces none.
    """
    items = benchmark.select(
        col("item_id").cast("string"),
        with_pushdown_barrier(_normalized_words()).alias("words"),
    )
    length = least(size("words"), lit(window_words))
    return (
        _hash_windows(items.filter(size("words") > 0), array(length))
        .groupBy(_window_text().alias("ngram"), "length", "digest")
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )


def _scan(
    documents: DataFrame, digests: DataFrame, lengths: list[int], heads: bool
) -> DataFrame:
    """Return hash matches with their ``ngram`` and, if ``heads``, one ``head`` row per document."""
    tokenized = documents.select(
        row_key().alias("key"),
        with_pushdown_barrier(_normalized_words()).alias("words"),
    )
    digest_lookup = broadcast(digests.withColumn("known", lit(True)))
    is_head = lit(heads) & (col("start") == 1) & (col("length") == lengths[0])
    return (
        _hash_windows(tokenized, lit(lengths))
        .join(digest_lookup, "digest", "left")
        .filter(is_head | col("known"))
        .select(
            "key",
            size("words").cast("bigint").alias("n_words"),
            is_head.alias("head"),
            "start",
            when(col("known"), _window_text()).alias("ngram"),
        )
    )


def _candidates(documents: DataFrame, ngrams: DataFrame, max_hashes: int) -> DataFrame:
    """Find candidate matches, scanning once per ``max_hashes`` n-grams (usually a single scan)."""
    n_ngrams, lengths = ngrams.agg(count("*"), collect_set("length")).first()
    n_shards = max(math.ceil(n_ngrams / max_hashes), 1)
    digests = ngrams.select("digest").distinct()
    scans = (
        _scan(
            documents,
            digests.filter(pmod("digest", lit(n_shards)) == shard),
            sorted(lengths) or [1],
            heads=shard == 0,
        )
        for shard in range(n_shards)
    )
    return reduce(DataFrame.union, map(materialize, scans))


def _merge_spans(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into 1-based (``first``, ``last``) word spans."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, a span ends at a gap before the next start.
        def has_gap_after(i: Column) -> Column:
            has_gap = get(bounds.firsts, i + 1) > get(bounds.lasts, i) + 1
            return coalesce(has_gap, lit(True))

        return arrays_zip(
            F.filter(bounds.firsts, lambda _, i: has_gap_after(i - 1)).alias("first"),
            F.filter(bounds.lasts, lambda _, i: has_gap_after(i)).alias("last"),
        )

    starts, ends = (
        sort_array(windows[field]).alias(f"{field}s") for field in ("first", "last")
    )
    return let(struct(starts, ends), merge)


def _verify_matches(candidates: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return ``spans``, ``n_hit`` and ``item_ids`` for each document with an exact n-gram match."""
    window_end = col("start") + col("length") - 1
    window = struct(col("start").alias("first"), window_end.alias("last"))
    hit_count = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.last - span.first + 1,
    )
    return (
        skew_join(candidates.filter(col("ngram").isNotNull()), ngrams, "ngram", "key")
        .groupBy("key", "n_words")
        .agg(collect_set(window).alias("windows"), collect_set("items").alias("items"))
        .select(
            "key",
            "n_words",
            sort_array(array_distinct(flatten("items"))).alias("item_ids"),
            with_pushdown_barrier(_merge_spans(col("windows"))).alias("spans"),
        )
        .withColumn("n_hit", hit_count)
    )


class Contamination:
    """Matches between the items of a ``benchmark`` (item_id, text) and ``documents``.

    A word is a *hit* if it is part of a matched n-gram. A document is *contaminated* if it has a
    hit and at least ``max_hit_percent`` of its words are hits. Items with a null ID are matched
    but not listed; duplicate items are listed once. An empty benchmark matches nothing.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        max_hit_percent: float = MAX_HIT_PERCENT,
        max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
    ) -> None:
        ngrams = materialize(benchmark_ngrams(benchmark, window_words))
        self._documents = documents
        self._candidates = _candidates(documents, ngrams, max_broadcast_hashes)
        self._hits = _verify_matches(self._candidates, ngrams).withColumn(
            "contaminated", 100 * col("n_hit") >= max_hit_percent * col("n_words")
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated`` and match details per row.

        The details are ``item_ids`` (sorted as strings) and ``spans``, both empty without a match.
        """
        word_counts = self._candidates.filter("head").select("key", "n_words")
        return word_counts.join(self._hits, ["key", "n_words"], "left").select(
            col("key.id").alias("doc_id"),
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
            coalesce("contaminated", lit(False)).alias("contaminated"),
        )

    def without_documents(self) -> DataFrame:
        """Return the rows that are not contaminated, unchanged."""
        key_col = unique_column_name(self._documents, "key")
        contaminated_keys = self._hits.filter("contaminated").select(
            col("key").alias(key_col)
        )
        keyed = self._documents.withColumn(key_col, row_key())
        return keyed.join(
            broadcast_if_small(contaminated_keys), key_col, "left_anti"
        ).drop(key_col)

    def without_spans(self) -> DataFrame:
        """Return all rows, removing matched words and their trailing separators from ``text``."""
        key_col = unique_column_name(self._documents, "key")
        spans_col = unique_column_name(self._documents, "spans")
        matches = self._hits.select(
            col("key").alias(key_col), col("spans").alias(spans_col)
        )
        prefix = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
        tokens = regexp_extract_all(
            "text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
        )

        def remove_spans(words: Column) -> Column:
            prev_ends = array_prepend(col(spans_col)["last"], 0)
            next_starts = array_append(col(spans_col)["first"], size(words) + 1)
            gaps = zip_with(
                prev_ends, next_starts, lambda a, b: F.slice(words, a + 1, b - a - 1)
            )
            return array_join(flatten(gaps), "")

        cleaned_text = when(
            col(spans_col).isNotNull(), concat(prefix, let(tokens, remove_spans))
        )
        return (
            self._documents.withColumn(key_col, row_key())
            .join(broadcast_if_small(matches), key_col, "left")
            .withColumn("text", coalesce(cleaned_text, "text"))
            .drop(key_col, spans_col)
        )
