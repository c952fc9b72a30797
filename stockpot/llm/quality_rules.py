"""Quality rules with adaptive thresholds per language and source, based on KLL quantile sketches.

Typical word lengths and symbol ratios differ between, say, German prose and English forum posts.
Instead of using fixed cutoffs, each signal must fall within interquartile range (IQR) bounds, or
Tukey fences, computed for the text's language and source. Unlike a percentile cutoff, IQR bounds
reject nothing from a uniformly clean source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from stockpot.functions.columns import with_pushdown_barrier, let
from stockpot.llm.columns import row_key, text_or_empty, words
from stockpot.llm.relational import skew_join
from stockpot.runtime.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 30
# Sketches are exact up to this many values; beyond that, the rank error is within about 0.3%.
SKETCH_SIZE = 1024
_WINDOW_WORDS = 3
_MERGE_GROUPS = 256


class Signal(NamedTuple):
    """A quality signal, defined as the ratio of two counts from ``compute_text_metrics``.

    ``min_spread`` is a lower bound on the IQR. Without it, a signal that is zero in most texts
    would reject a text for one stray character.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repetition", "n_repeat_words", "n_words", 0.12),
)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""
    n_ngrams = size(tokens) - (_WINDOW_WORDS - 1)
    offsets = range(_WINDOW_WORDS)
    sorted_ngrams = sort_array(
        arrays_zip(
            *(
                F.slice(tokens, offset + 1, n_ngrams).alias(f"word{offset}")
                for offset in offsets
            ),
            sequence(lit(1), n_ngrams).alias("start"),
        )
    )

    def count_covered_words(ngrams: Column) -> Column:
        def equals_next(i: Column) -> Column:
            first, second, third = (
                ngrams[i][f"word{offset}"] == ngrams[i + 1][f"word{offset}"]
                for offset in offsets
            )
            return third & second & first

        def get_pair_positions(i: Column) -> Column:
            return array(
                *(ngrams[i + j].start + offset for j in (0, 1) for offset in offsets)
            )

        duplicates = F.filter(sequence(lit(0), size(ngrams) - 2), equals_next)
        return size(array_distinct(flatten(transform(duplicates, get_pair_positions))))

    return when(n_ngrams >= 2, let(sorted_ngrams, count_covered_words)).otherwise(0)


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules in a single pass over the texts.

    Returns ``key``, the group key ``peers`` (a struct of ``lang`` and ``source``) and the counts.
    Lines are split on line feeds, and blank lines are ignored.
    """
    tokenized = documents.select(
        row_key().alias("key"),
        struct("lang", "source").alias("peers"),
        text_or_empty().alias("text"),
        with_pushdown_barrier(words(text_or_empty())).alias("words"),
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    return tokenized.withColumn("lines", with_pushdown_barrier(lines)).select(
        "key",
        "peers",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def merge_sketches(
    sketches: DataFrame,
    group_key: Column | str = "peers",
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Merge sketches by ``group_key``, e.g. across crawls or across all sources of a language."""
    merged = (
        kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name, *_ in signals
    )
    return sketches.groupBy(group_key).agg(F.sum("texts").alias("texts"), *merged)


def sketch_signals(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """For each ``peers`` group, count the ``texts`` with words and build one sketch per signal.

    Uses a salted two-stage aggregation so that a source present in every partition is no hot key.
    """
    sketches = (
        kll_sketch_agg_double(s.value(), SKETCH_SIZE).alias(s.name) for s in signals
    )
    salted = metrics.withColumn("salt", spark_partition_id() % _MERGE_GROUPS)
    partial = salted.groupBy("peers", "salt").agg(
        count_if(col("n_words") > 0).alias("texts"), *sketches
    )
    return merge_sketches(partial, "peers", signals)


def _iqr_bounds(signal: Signal, multiplier: float) -> Column:
    q1, q3 = (kll_sketch_get_quantile_double(signal.name, lit(q)) for q in (0.25, 0.75))
    margin = multiplier * greatest(q3 - q1, lit(signal.min_spread))
    low = q1 - margin if signal.two_sided else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)


def adaptive_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence_width: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute ``fences``, the lower and upper bound of each signal, for each ``peers`` group.

    The bounds lie ``fence_width`` IQRs beyond the quartiles. A group with fewer than
    ``min_group_size`` texts falls back to language-level bounds, then to corpus-level bounds. If
    the corpus is also too small, the bounds are null and reject nothing.
    """
    large_enough = col("texts") >= max(min_group_size, 1)
    bounds = when(
        large_enough, struct(*(_iqr_bounds(signal, fence_width) for signal in signals))
    )
    groups = materialize(sketches).withColumn("language", struct("peers.lang"))
    languages = merge_sketches(groups, "language", signals)
    corpus_bounds = merge_sketches(languages, lit(True), signals).select(bounds)
    fallback_bounds = languages.select(
        "language", coalesce(bounds, corpus_bounds.scalar()).alias("wider")
    )
    group_bounds = groups.select("peers", "language", bounds.alias("own"))
    return skew_join(group_bounds, fallback_bounds, "language", "peers").select(
        "peers", coalesce("own", "wider").alias("fences")
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Join each text to its group's bounds and add ``base_failed``, ``kept`` and ``outliers``."""

    def name_if_outlier(signal: Signal) -> Column:
        bounds = col("fences")[signal.name]
        return when(~signal.value().between(bounds.low, bounds.high), signal.name)

    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    outliers = concat_ws(",", *map(name_if_outlier, signals))
    return skew_join(metrics, thresholds, "peers", "key").withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (outliers == ""),
            "outliers": outliers,
        }
    )


def apply_quality_rules(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence_width: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, group bounds (``fences``) and rule results.

    ``base_failed`` flags texts with fewer than 50 words (including empty texts) or with more than
    half of their words in duplicate trigrams. ``outliers`` lists the signals outside their
    inclusive bounds. A text is ``kept`` if it passes both checks. A null language or source is a
    regular group value, and duplicate rows all count towards the quartiles. Sketches of large
    groups are randomized, so results for a text close to a bound may vary between runs.
    """
    metrics = materialize(compute_text_metrics(documents))
    sketches = sketch_signals(metrics, signals)
    thresholds = adaptive_thresholds(sketches, signals, fence_width, min_group_size)
    results = apply_thresholds(metrics, thresholds, signals)
    return results.select(col("key.id").alias("doc_id"), "*")
