"""Exact and approximate term statistics, computed from a ``terms`` column."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    posexplode_outer,
    spark_partition_id,
)

from stockpot.models.featurizers import MIN_ROW_FREQUENCY
from stockpot.runtime.execution import broadcast_if_small
from stockpot.runtime.storage import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch of this size has a maximum error of 0.022% of all term occurrences.
_TRACKED_TERMS = 10_000
# Per-partition sketches are merged in two stages: into this many groups, then into one.
_MERGE_GROUPS = 256


def compute_term_doc_frequencies(
    df: DataFrame, min_doc_freq: int = MIN_ROW_FREQUENCY
) -> DataFrame:
    """Return each ``term`` with a document frequency (``recipe_count``) >= ``min_doc_freq``."""
    return (
        df.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("recipe_count"))
        .filter(col("recipe_count") >= min_doc_freq)
    )


def build_frequency_histogram(frequencies: DataFrame) -> DataFrame:
    """Count the terms at (``terms``) and above (``terms_above``) each ``recipe_count``.

    N term occurrences yield at most sqrt(2N) distinct counts, so the unpartitioned window is small.
    """
    window = Window.orderBy(desc("recipe_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = frequencies.groupBy("recipe_count").agg(count("*").alias("terms"))
    return histogram.withColumn(
        "terms_above", coalesce(F.sum("terms").over(window), lit(0))
    )


def rank_vocabulary(df: DataFrame) -> DataFrame:
    """Return the frequent terms with their share of rows and rank. Ties get the same rank."""
    # Append an empty sentinel term to every row, so the same aggregation yields the row count.
    counts = materialize(
        compute_term_doc_frequencies(df.withColumn("terms", array_append("terms", "")))
    )
    total_rows = counts.select(F.max("recipe_count")).scalar()
    vocab_df = counts.filter("term != ''")
    return vocab_df.join(
        broadcast_if_small(build_frequency_histogram(vocab_df)), "recipe_count"
    ).select(
        "term",
        "recipe_count",
        (col("recipe_count") / total_rows).alias("recipe_share"),
        (col("terms_above") + 1).alias("frequency_rank"),
    )


def estimate_distinct_terms(df: DataFrame, group_col: str) -> DataFrame:
    """Estimate the distinct term count per ``group_col`` value and overall (scope 'all')."""
    occurrences = df.select(group_col, posexplode_outer("terms").alias("index", "term"))
    sketches = occurrences.groupBy(group_col).agg(
        expr("count_if(coalesce(index, 0) = 0) AS usable_rows"),
        hll_sketch_agg("term", _REGISTER_BITS).alias("sketch"),
    )
    scopes_sql = (
        f"stack(2, '{group_col}', {group_col}, 'all', null) AS (scope, {group_col})"
    )
    # Ensure the 'all' row exists even when the input is empty.
    default_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all'", "null", "0", "null"
    )
    merged = hll_union_agg("sketch")
    return (
        sketches.selectExpr(scopes_sql, "usable_rows", "sketch")
        .union(default_row)
        .groupBy("scope", group_col)
        .agg(
            F.sum("usable_rows").alias("usable_rows"),
            # Union the sketch with itself: an unmerged sketch's estimate depends on input order.
            hll_sketch_estimate(hll_union(merged, merged)).alias("distinct_terms"),
        )
    )


def estimate_frequent_terms(df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Estimate which terms reach ``min_share`` of all occurrences, shuffling only sketches."""
    occurrences = df.select(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        explode("terms").alias("term"),
    )
    sketches = occurrences.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(term, {_TRACKED_TERMS}) AS sketch"),
        count("*").alias("term_uses"),
    )
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_TERMS}) AS sketch"),
        F.sum("term_uses").alias("term_uses"),
    )
    num_candidates = min(_TRACKED_TERMS, math.ceil(2 / min_share))
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (term, estimated_count)",
        "term_uses",
    ).filter(col("estimated_count") >= col("term_uses") * min_share)
